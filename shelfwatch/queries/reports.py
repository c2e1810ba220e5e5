"""Standard message, channel and product reports, plus message search."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import products, reports, search
from shelfwatch.plans import load, mentions, serving
from shelfwatch.plans.reporting import result_to_measures, run_report
from shelfwatch.queries.defaults import (
    CHANNEL,
    REPORT_CALLS,
    RUN_TIME,
    SEARCH_QUERY,
    SERVING_CALLS,
    TODAY,
    create_serving_warehouse,
    create_warehouse,
    raw_messages,
)
from shelfwatch.session import run_concurrently
from shelfwatch.sources.dataset import (
    read_lake_inventory,
    read_table,
    extract_temp_lake,
)
from shelfwatch.vocabulary import PRODUCTS


def message_stats(spark: SparkSession, dataset: str) -> DataFrame:
    """Return message count, channel count, media usage and average views across all messages."""
    return reports.message_stats(raw_messages(spark, dataset))


def channel_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Count messages per channel for the post-load report."""
    return reports.channel_counts(raw_messages(spark, dataset))


def channel_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank all channels by message count."""
    return reports.channel_summary(raw_messages(spark, dataset))


def channel_activity(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one channel's daily activity for the last week, with its all-time metrics."""
    return reports.channel_activity(raw_messages(spark, dataset), CHANNEL, TODAY)


def channel_daily_activity(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one channel's daily activity for the last week without scanning older messages."""
    return reports.channel_daily_activity(raw_messages(spark, dataset), CHANNEL, TODAY)


def channel_activity_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one channel's all-time metrics."""
    return reports.channel_activity_summary(raw_messages(spark, dataset), CHANNEL)


def daily_trends(spark: SparkSession, dataset: str) -> DataFrame:
    """Return daily message counts and average views for the last week."""
    return reports.daily_trends(raw_messages(spark, dataset), TODAY)


def visual_overall(spark: SparkSession, dataset: str) -> DataFrame:
    """Return counts and average views for messages with and without media."""
    return reports.visual_overall(raw_messages(spark, dataset))


def visual_by_channel(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank all channels by their share of messages with media."""
    return reports.visual_by_channel(raw_messages(spark, dataset))


def media_sample(spark: SparkSession, dataset: str) -> DataFrame:
    """Return a sample of 20 messages with media."""
    return reports.media_sample(raw_messages(spark, dataset))


def top_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the ten most mentioned products."""
    return products.top_products(raw_messages(spark, dataset))


def top_products_by_channel(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the ten most mentioned products for each channel."""
    return products.top_products_by_channel(raw_messages(spark, dataset))


def refresh_product_mentions(spark: SparkSession, dataset: str) -> DataFrame:
    """Build mention counts per product, channel and day, and return them updated by an upsert."""
    warehouse = create_warehouse(spark, dataset, "raw_messages")
    mentions.refresh_product_mentions(warehouse, PRODUCTS)
    load.upsert_records(warehouse, read_table(spark, dataset, "lake_records"))
    return warehouse.read("mention_sums")


def keyword_mentions(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the messages that mention each keyword monitored after a load."""
    return products.keyword_mentions(raw_messages(spark, dataset))


def search_messages(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the 20 most viewed messages that contain the search keyword."""
    return search.search_messages(raw_messages(spark, dataset), SEARCH_QUERY)


def search_batch(spark: SparkSession, dataset: str) -> DataFrame:
    """Run all saved searches and return their results."""
    requests_df = read_table(spark, dataset, "search_requests")
    return search.search_batch(raw_messages(spark, dataset), requests_df)


def answer_report_calls(spark: SparkSession, dataset: str) -> DataFrame:
    """Run ten report calls against a stored warehouse and return their measures or rejections."""
    warehouse = create_warehouse(spark, dataset, "raw_messages", "image_detections")

    def run_call(call_no: int, report_name: str, params: dict) -> DataFrame:
        result = run_report(warehouse, report_name, TODAY, **params)
        return result_to_measures(spark, report_name, result).select(
            F.lit(call_no).alias("call_no"), "*"
        )

    tasks = (
        partial(run_call, call_no, *call)
        for call_no, call in enumerate(REPORT_CALLS, 1)
    )
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def serve_reports_from_lake(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the lake into a serving table and return the measures of every successful report."""
    warehouse = create_serving_warehouse(spark, dataset)
    inventory_df = read_lake_inventory(spark, dataset)
    with extract_temp_lake(spark, dataset) as lake_root:
        serving_run = serving.serve_reports_from_lake(
            warehouse, lake_root, RUN_TIME, SERVING_CALLS, inventory_df
        )
    measure_dfs = (
        result_to_measures(spark, report_name, result)
        for report_name, result in serving_run.answers
    )
    return (
        reduce(DataFrame.union, measure_dfs)
        .filter(F.col("status") == "ok")
        .drop("status")
    )


def most_viewed(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the five most viewed messages that have text."""
    return search.most_viewed(raw_messages(spark, dataset))
