"""Staging and star schema models, and the pipelines that refresh them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import marts
from shelfwatch.operators.images import filter_by_extension
from shelfwatch.plans import enrich, load, refresh, transform
from shelfwatch.queries.defaults import (
    LINK_MARKER,
    RUN_TIME,
    load_dataset_detector,
    unique_database_name,
    create_warehouse,
    read_staged_messages,
)
from shelfwatch.session import checkpoint_table, run_concurrently, new_scratch_path
from shelfwatch.sources.dataset import (
    read_lake_inventory,
    read_photo_inventory,
    read_table,
    extract_temp_lake,
    extract_temp_photos,
)


def stage_messages(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the cleaned messages that feed the marts."""
    return read_staged_messages(spark, dataset)


def dim_channels(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the channel dimension with type, active period, post volume and average views."""
    return marts.dim_channels(read_staged_messages(spark, dataset), RUN_TIME)


def dim_dates(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the date dimension covering the full date range of the messages."""
    return marts.dim_dates(read_staged_messages(spark, dataset))


def fct_messages(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the fact table of dated messages, with keys, engagement and content category."""
    return marts.fct_messages(read_staged_messages(spark, dataset), RUN_TIME)


def fct_image_detections(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the image fact table: each detection row with its message's keys and engagement."""
    detections_df = read_table(spark, dataset, "image_detections")
    return marts.fct_image_detections(detections_df, fct_messages(spark, dataset))


def build_star_schema(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish staging and the four marts to a new database and return their summary metrics."""
    warehouse = create_warehouse(spark, dataset, "raw_messages", "image_detections")
    database = transform.build_star_schema(warehouse, unique_database_name(), RUN_TIME)
    return transform.describe_models(database)


def refresh_marts_incrementally(spark: SparkSession, dataset: str) -> DataFrame:
    """Update the stored marts from incoming records and return fact totals per channel."""
    warehouse = create_warehouse(spark, dataset, "raw_messages")
    transform.refresh_marts(warehouse, RUN_TIME)
    load.upsert_records(warehouse, read_table(spark, dataset, "lake_records"))
    transform.refresh_marts(warehouse, RUN_TIME)
    channels_df = warehouse.read("dim_channels").drop(
        "channel_type", "days_active", "updated_at"
    )
    return marts.channel_fact_totals(channels_df, warehouse.read("fct_messages"))


def refresh_warehouse(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the daily pipeline (load, image enrichment, rebuild, checks) and return its counts."""
    warehouse = create_warehouse(spark, dataset, "raw_messages", "image_detections")
    detector_outputs_df = read_table(spark, dataset, "detector_outputs")
    with extract_temp_lake(spark, dataset) as lake_root:
        return refresh.refresh_warehouse(
            warehouse, lake_root, detector_outputs_df, unique_database_name(), RUN_TIME
        )


def daily_run_with_detection(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the daily pipeline with object detection and return published facts for stored images."""
    warehouse = create_warehouse(spark, dataset, "raw_messages", "image_detections")
    lake_inventory_df = read_lake_inventory(spark, dataset)
    photo_inventory_df = read_photo_inventory(spark, dataset)
    with extract_temp_lake(spark, dataset) as lake_root, extract_temp_photos(
        spark, dataset
    ) as photo_root:
        detector = load_dataset_detector(spark, dataset)
        scoring_config = enrich.PhotoScoringConfig(
            photo_root, detector, inventory=photo_inventory_df
        )
        counts_df = refresh.refresh_warehouse(
            warehouse,
            lake_root,
            scoring_config,
            unique_database_name(),
            RUN_TIME,
            inventory=lake_inventory_df,
        )
    total_cols = {
        measure: F.lit(total).cast("bigint") for measure, total in counts_df.collect()
    }
    stored_images_df = filter_by_extension(read_table(spark, dataset, "image_files"))
    facts_df = warehouse.database().read("fct_image_detections")
    return facts_df.join(stored_images_df, "image_path", "left_semi").select(
        "image_path",
        "message_id",
        "channel_key",
        "date_key",
        "total_engagement",
        "image_category",
        "is_medical",
        "total_detections",
        total_cols["fct_messages"].alias("message_facts"),
        total_cols["fct_image_detections"].alias("image_facts"),
        total_cols["checks_failed"].alias("checks_failed"),
    )


def publish_warehouse(spark: SparkSession, dataset: str) -> DataFrame:
    """Describe the seven published tables and views after a build, a load and a refresh."""
    warehouse = create_warehouse(spark, dataset, "raw_messages", "image_detections")
    database = transform.build_star_schema(warehouse, unique_database_name(), RUN_TIME)

    def snapshot_metrics(phase: str) -> DataFrame:
        metrics_df = transform.describe_published(database)
        return checkpoint_table(metrics_df.select(F.lit(phase).alias("phase"), "*"))

    after_build_df = snapshot_metrics("built")
    detector_outputs_df = read_table(spark, dataset, "detector_outputs")
    run_concurrently(
        spark,
        lambda: load.upsert_records(
            warehouse, read_table(spark, dataset, "lake_records")
        ),
        lambda: enrich.enrich_and_load(
            warehouse, detector_outputs_df, warehouse.exports, RUN_TIME
        ),
    )
    after_load_df = snapshot_metrics("loaded")
    transform.refresh_marts(warehouse, RUN_TIME)
    return after_build_df.union(after_load_df).union(snapshot_metrics("refreshed"))


def collect_to_marts(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the initial load from fetched posts to the marts and reconcile it per channel."""
    return refresh.collect_to_marts(
        create_warehouse(spark, dataset),
        lists=read_table(spark, dataset, "channel_lists"),
        fetches=read_table(spark, dataset, "source_posts"),
        images=read_table(spark, dataset, "image_files"),
        detected=read_table(spark, dataset, "detector_outputs"),
        lake=new_scratch_path(spark, "lake"),
        database=unique_database_name(),
        as_of=RUN_TIME,
        link_marker=LINK_MARKER,
    )
