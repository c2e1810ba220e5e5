"""Batch jobs composed from sources and operators. Each is safe to interrupt and rerun."""
