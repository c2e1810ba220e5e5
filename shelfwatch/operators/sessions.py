"""Sessionization of each channel's posts: a session ends when inactivity exceeds a gap.

Posts are bucketed into time slots the length of the gap. Posts in one slot always belong to the
same session, so per-slot aggregates are sufficient and a high-volume channel is spread across all
tasks instead of causing skew.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.dates import EPOCH, seconds_between, utc_literal
from shelfwatch.operators.collection import POST_KEY_COLUMNS
from shelfwatch.operators.copies import distinct_rows
from shelfwatch.operators.joins import with_keys

SESSION_GAP = timedelta(minutes=30)
SLOT_KEY = ("channel_name", "slot")
SESSION_KEY = ("channel_name", "session_start")


def _slot_index(column: str, gap: timedelta) -> Column:
    epoch_seconds = seconds_between(utc_literal(EPOCH), F.col(column))
    return F.floor(epoch_seconds / Decimal(str(gap.total_seconds()))).cast("bigint")


def posting_slots(fetches: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return the first and last post time and the distinct post count per channel and slot.

    Supports streaming DataFrames.
    """
    events = fetches.filter(F.col("posted_at").isNotNull()).select(
        *POST_KEY_COLUMNS, "posted_at"
    )
    return (
        distinct_rows(events)
        .groupBy("channel_name", _slot_index("posted_at", gap).alias("slot"))
        .agg(
            F.min("posted_at").alias("first_post"),
            F.max("posted_at").alias("last_post"),
            F.count("*").alias("posts"),
        )
    )


def posting_sessions(slots: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge slots into sessions.

    Each window partition holds one row per slot, regardless of the channel's post volume.
    """
    slot_window = Window.partitionBy("channel_name").orderBy("slot")
    is_same_session = F.col("first_post") <= F.lag("last_post").over(
        slot_window
    ) + F.lit(gap)
    return (
        slots.withColumn("opens", F.when(is_same_session, 0).otherwise(1))
        .withColumn("session", F.sum("opens").over(slot_window))
        .groupBy("channel_name", "session")
        .agg(
            F.min("first_post").alias("session_start"),
            F.max("last_post").alias("session_end"),
            F.sum("posts").alias("posts"),
        )
        .drop("session")
    )


def explode_session_slots(
    sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Explode each session into one row per ``slot`` that it spans."""
    slots = F.sequence(
        _slot_index("session_start", gap), _slot_index("session_end", gap)
    )
    return sessions.withColumn("slot", F.explode(slots))


def find_adjacent_sessions(
    sessions: DataFrame, slots: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the sessions that a post in any of ``slots`` could extend or merge."""
    slot = F.col("slot")
    adjacent_slots = slots.select(
        "channel_name", F.explode(F.sequence(slot - 1, slot + 1)).alias("slot")
    )
    return (
        with_keys(explode_session_slots(sessions, gap), adjacent_slots)
        .drop("slot")
        .distinct()
    )
