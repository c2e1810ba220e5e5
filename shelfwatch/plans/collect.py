"""Collection jobs that write fetched posts to the JSON lake."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import utc_literal
from shelfwatch.operators.collection import (
    LINK_MARKER,
    attach_media,
    latest_per_channel,
    listed_channels,
    normalize_posts,
)
from shelfwatch.sources.lake import write_lake, write_snapshot

# Default number of latest posts per channel for collection and snapshot runs.
DEFAULT_COLLECT_LIMIT = 500
DEFAULT_SNAPSHOT_LIMIT = 100


def collect_channels(
    lists: DataFrame,
    fetches: DataFrame,
    images: DataFrame,
    lake: str,
    limit: int = DEFAULT_COLLECT_LIMIT,
    link_marker: str = LINK_MARKER,
) -> int:
    """Write each listed channel's latest ``limit`` posts to the lake and return how many were new.

    A post is linked to its photo if ``images`` contains that ``image_path``. Listed channels
    without posts are skipped, and records already in the lake are left unchanged.
    """
    posts = latest_per_channel(fetches, listed_channels(lists, link_marker), limit)
    records = normalize_posts(attach_media(posts, images), "fetch_seq")
    return write_lake(records, lake, order=["fetch_seq"])


def snapshot_channels(
    fetches: DataFrame, lake: str, as_of: datetime, limit: int = DEFAULT_SNAPSHOT_LIMIT
) -> int:
    """Snapshot each channel's latest posts as of ``as_of`` and return the number written.

    The snapshot is written to that date's partition, and a later snapshot of the same date
    overwrites it. Since :func:`collect_channels` never updates existing records, snapshots are how
    refreshed counters reach the lake.
    """
    fetches_as_of = fetches.filter(F.col("fetched_at") <= utc_literal(as_of))
    return write_snapshot(
        normalize_posts(latest_per_channel(fetches_as_of, limit=limit)), lake, as_of
    )
