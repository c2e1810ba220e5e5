"""Queries that collect posts and ingest them into the JSON lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import collection
from shelfwatch.plans import collect
from shelfwatch.queries.defaults import (
    BACKFILL_AFTER,
    BACKFILL_BEFORE,
    LINK_MARKER,
    SNAPSHOT_TIMES,
    read_overlapping_batches,
)
from shelfwatch.session import new_scratch_path
from shelfwatch.sources import lake
from shelfwatch.sources.dataset import read_table


def parse_channel_lists(spark: SparkSession, dataset: str) -> DataFrame:
    """Parse the channel name and handle from each entry in the collector's channel lists."""
    channel_lists_df = read_table(spark, dataset, "channel_lists")
    return collection.parse_channels(channel_lists_df, link_marker=LINK_MARKER)


def normalize_posts(spark: SparkSession, dataset: str) -> DataFrame:
    """Flatten the latest fetch of each post and attach the path of its stored photo."""
    posts_df = collection.latest_fetches(read_table(spark, dataset, "source_posts"))
    images_df = read_table(spark, dataset, "image_files")
    return collection.normalize_posts(collection.attach_media(posts_df, images_df))


def pending_media(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the photos pending download, with their target paths."""
    posts_df = collection.latest_fetches(read_table(spark, dataset, "source_posts"))
    return collection.pending_media(posts_df, read_table(spark, dataset, "image_files"))


def backfill_channel_posts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the latest 1,000 posts per listed channel within the backfill window."""
    channels_df = collection.listed_channels(
        read_table(spark, dataset, "channel_lists"), LINK_MARKER
    )
    fetches_df = read_table(spark, dataset, "source_posts")
    posts_df = collection.latest_per_channel(
        fetches_df, channels_df, before=BACKFILL_BEFORE, after=BACKFILL_AFTER
    )
    return posts_df.select(
        "channel_name",
        F.col("post_id").alias("message_id"),
        "place",
        "posted_at",
        "views",
    )


def write_lake(spark: SparkSession, dataset: str) -> DataFrame:
    """Write deduplicated incoming records (first occurrence kept) to a new lake and read it back."""
    root = new_scratch_path(spark, "lake")
    lake.write_lake(read_table(spark, dataset, "lake_records"), root)
    return lake.read_lake(spark, root)


def landed_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Write two overlapping batches and count messages per day and channel without reading JSON."""
    root = new_scratch_path(spark, "lake")
    for batch_df in read_overlapping_batches(spark, dataset):
        lake.write_lake(batch_df, root)
    return lake.get_lake_counts(spark, root)


def collect_channels_to_lake(spark: SparkSession, dataset: str) -> DataFrame:
    """Collect the listed channels into a lake seeded with the incoming records and read it back."""
    root = new_scratch_path(spark, "lake")
    lake.write_lake(read_table(spark, dataset, "lake_records"), root)
    collect.collect_channels(
        lists=read_table(spark, dataset, "channel_lists"),
        fetches=read_table(spark, dataset, "source_posts"),
        images=read_table(spark, dataset, "image_files"),
        lake=root,
        link_marker=LINK_MARKER,
    )
    return lake.read_lake(spark, root)


def snapshot_channels_to_lake(spark: SparkSession, dataset: str) -> DataFrame:
    """Snapshot each channel's latest posts three times over two days and read the lake back."""
    root = new_scratch_path(spark, "lake")
    for run_time in SNAPSHOT_TIMES:
        collect.snapshot_channels(
            read_table(spark, dataset, "source_posts"), root, run_time
        )
    return lake.read_lake(spark, root)
