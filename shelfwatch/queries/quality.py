"""Data quality checks and audits."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import audits, marts
from shelfwatch.plans import checks
from shelfwatch.queries.collection import parse_channel_lists
from shelfwatch.queries.defaults import (
    RUN_TIME,
    create_warehouse,
    raw_messages,
    read_staged_messages,
)
from shelfwatch.session import checkpoint_table, run_concurrently
from shelfwatch.sources.dataset import read_table
from shelfwatch.sources.photos import with_size_bytes


def run_data_checks(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the 30 data quality checks on staging and freshly built marts and return the results."""
    staged_df = read_staged_messages(spark, dataset)
    channels_df, facts_df = run_concurrently(
        spark,
        lambda: checkpoint_table(marts.dim_channels(staged_df, RUN_TIME)),
        lambda: checkpoint_table(marts.fct_messages(staged_df, RUN_TIME)),
    )
    models = {
        "stage_messages": staged_df,
        "dim_channels": channels_df,
        "dim_dates": checkpoint_table(marts.dates_of_channels(channels_df)),
        "fct_messages": facts_df,
    }
    failures_table = create_warehouse(spark, dataset).table("check_failures")
    return checks.run_checks(models, RUN_TIME, failures_table).results


def message_check_failures(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one row per staged message and failed row-level check."""
    failures_table = create_warehouse(spark, dataset).table("message_check_failures")
    return checks.store_message_failures(
        read_staged_messages(spark, dataset), RUN_TIME, failures_table
    )


def duplicate_record_ids(spark: SparkSession, dataset: str) -> DataFrame:
    """Find duplicate IDs caused by redeliveries, updates or cross-channel collisions."""
    return audits.duplicate_record_ids(read_table(spark, dataset, "lake_records"))


def orphan_detections(spark: SparkSession, dataset: str) -> DataFrame:
    """Find detection rows that reference a missing or mismatched message."""
    detections_df = read_table(spark, dataset, "image_detections")
    return audits.orphan_detections(detections_df, raw_messages(spark, dataset))


def image_link_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Find mismatches between message photo links and the photo store."""
    image_files_df = with_size_bytes(read_table(spark, dataset, "image_files"))
    return audits.image_link_audit(raw_messages(spark, dataset), image_files_df)


def channel_list_gaps(spark: SparkSession, dataset: str) -> DataFrame:
    """Find listed channels with no posts, and unlisted channels that were fetched or mentioned."""
    list_entries_df = parse_channel_lists(spark, dataset)
    return audits.channel_list_gaps(
        list_entries_df, read_table(spark, dataset, "source_posts")
    )


def raw_data_key_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Profile the keys and value types in the raw JSON to detect unmapped source fields."""
    return audits.raw_data_key_profile(raw_messages(spark, dataset))
