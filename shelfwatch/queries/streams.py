"""Streaming jobs, each run until all available input in the dataset has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.plans.warehouse import Warehouse
from shelfwatch.queries.defaults import catch_up_options, create_warehouse
from shelfwatch.session import new_scratch_path
from shelfwatch.sources.dataset import stream_table, extract_temp_lake
from shelfwatch.sources.lake import read_lake
from shelfwatch.sources.photos import with_size_bytes
from shelfwatch.streaming import ingest, landing, monitors, rollups


def _run_stream_to_completion(
    warehouse: Warehouse,
    start_query: Callable[..., StreamingQuery],
    dataset: str,
    *table_names: str,
    **query_kwargs: object,
) -> None:
    """Start a streaming query on the given tables and block until it has processed them."""
    stream_dfs = [
        stream_table(warehouse.spark, dataset, table_name) for table_name in table_names
    ]
    options = catch_up_options(warehouse.spark, dataset, table_names[0])
    start_query(
        warehouse, *stream_dfs, **query_kwargs, options=options
    ).awaitTermination()


def ingest_lake_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """Upsert lake files into a new raw table as they arrive and return the table."""
    warehouse = create_warehouse(spark, dataset)
    options = catch_up_options(spark, dataset, "lake_files")
    notifications_df = with_size_bytes(stream_table(spark, dataset, "lake_files"))
    with extract_temp_lake(spark, dataset) as lake_root:
        ingest.ingest_incremental(
            warehouse,
            lake_root,
            options=options,
            watch=False,
            notifications=notifications_df,
        ).awaitTermination()
    return warehouse.read("raw_messages").drop("raw_data")


def stream_land_posts(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the first fetch of each post to a new lake and return the lake's records."""
    lake_root = new_scratch_path(spark, "lake")
    _run_stream_to_completion(
        create_warehouse(spark, dataset),
        landing.land_posts,
        dataset,
        "source_posts",
        lake=lake_root,
    )
    return read_lake(spark, lake_root)


def stream_channel_activity(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate posts and views per channel and day, using the latest fetch of each post."""
    warehouse = create_warehouse(spark, dataset)
    _run_stream_to_completion(
        warehouse, rollups.track_channel_activity, dataset, "source_posts"
    )
    return warehouse.read("channel_activity").drop("posts_with_views")


def stream_enrich_images(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate images, detections and views per channel and image category."""
    warehouse = create_warehouse(spark, dataset, "raw_messages")
    _run_stream_to_completion(
        warehouse, rollups.track_image_results, dataset, "detector_outputs"
    )
    return warehouse.read("image_report")


def stream_product_mentions(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate the posts and channels that mention each product over one-day sliding windows."""
    warehouse = create_warehouse(spark, dataset)
    _run_stream_to_completion(
        warehouse, monitors.track_product_mentions, dataset, "source_posts"
    )
    return warehouse.read("product_mentions")


def stream_latest_prices(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the latest, minimum and maximum quoted price per channel and product."""
    warehouse = create_warehouse(spark, dataset)
    _run_stream_to_completion(
        warehouse, monitors.track_latest_prices, dataset, "source_posts"
    )
    return warehouse.read("latest_prices")


def stream_posting_sessions(spark: SparkSession, dataset: str) -> DataFrame:
    """Group each channel's posts into sessions of activity."""
    warehouse = create_warehouse(spark, dataset)
    _run_stream_to_completion(
        warehouse, monitors.track_posting_sessions, dataset, "source_posts"
    )
    return warehouse.read("posting_sessions")


def stream_photo_arrivals(spark: SparkSession, dataset: str) -> DataFrame:
    """Classify each photo post's image file as on time, late or missing."""
    warehouse = create_warehouse(spark, dataset)
    _run_stream_to_completion(
        warehouse, monitors.track_photo_arrivals, dataset, "source_posts", "image_files"
    )
    return warehouse.read("photo_arrivals")


def stream_load_monitor(spark: SparkSession, dataset: str) -> DataFrame:
    """Return hourly data quality and lateness metrics for incoming records."""
    warehouse = create_warehouse(spark, dataset)
    _run_stream_to_completion(
        warehouse, monitors.track_load_quality, dataset, "lake_records"
    )
    return warehouse.read("load_quality")
