"""Structured Streaming jobs that keep warehouse tables up to date.

Posts are refetched and files can arrive months late, so no job uses a watermark and no result
depends on arrival order. Each job resumes from its checkpoint, and batch replays are idempotent.
"""
