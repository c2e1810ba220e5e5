"""Queries for the photo store, image enrichment and object detection reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.models import detection
from shelfwatch.operators import image_reports, images
from shelfwatch.plans import enrich
from shelfwatch.queries.defaults import (
    RUN_TIME,
    load_dataset_detector,
    create_warehouse,
    raw_messages,
)
from shelfwatch.queries.warehouse import fct_image_detections
from shelfwatch.session import new_scratch_path
from shelfwatch.sources import exports, photos
from shelfwatch.sources.dataset import (
    read_photo_inventory,
    read_optional_table,
    read_photos,
    read_table,
    extract_temp_photos,
)


def _read_detector_outputs(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "detector_outputs")


def scan_images(spark: SparkSession, dataset: str) -> DataFrame:
    """List the images in the photo store, with the channel and message id parsed from each path."""
    with extract_temp_photos(spark, dataset) as root:
        return photos.scan_images(
            spark, root, inventory=read_photo_inventory(spark, dataset)
        )


def decode_images(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each image's detected format, decode status, size and brightness."""
    return photos.decode_images(read_photos(spark, dataset))


def unscored_images(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the stored images that still need scoring, with the reason for each."""
    files_df = images.filter_by_extension(
        read_table(spark, dataset, "image_files").drop("content")
    )
    scored_df = read_table(spark, dataset, "image_detections")
    return images.unscored_images(
        files_df, scored_df, _read_detector_outputs(spark, dataset)
    )


def detect_objects(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the dataset's detector, returning a row per object, or one with nulls if an image has none."""
    objects_df = load_dataset_detector(spark, dataset)(
        read_photos(spark, dataset)
    ).select(
        "image_path",
        "readable",
        F.posexplode_outer("detections").alias("object_index", "found"),
    )
    return objects_df.select(
        "image_path",
        "readable",
        "object_index",
        "found.class_id",
        *images.object_columns("found")
    )


def enrich_images(spark: SparkSession, dataset: str) -> DataFrame:
    """Export each image's category, medical flag and object counts to CSV and JSON, and return them."""
    results_df = enrich.export_results(
        _read_detector_outputs(spark, dataset), new_scratch_path(spark, "exports")
    )
    return images.flatten_results(results_df)


def enrich_images_simple(spark: SparkSession, dataset: str) -> DataFrame:
    """Export the category and object classes of each JPEG or PNG image and read them back."""
    output_path = new_scratch_path(spark, "exports")
    results_df = enrich.export_simple_results(
        _read_detector_outputs(spark, dataset), output_path
    )
    return results_df.withColumn("object_classes", F.array_join("object_classes", ","))


def enrich_photo_store(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the full image job on the external detector's outputs and return the new detection table."""
    warehouse = create_warehouse(spark, dataset)
    detector = detection.recorded_detector(_read_detector_outputs(spark, dataset))
    with extract_temp_photos(spark, dataset) as root:
        scoring_config = enrich.PhotoScoringConfig(
            root, detector, inventory=read_photo_inventory(spark, dataset)
        )
        enrich.enrich_photo_store(
            warehouse, scoring_config, warehouse.exports, RUN_TIME
        )
    detections_df = warehouse.ensure_tables().read("image_detections")
    return detections_df.select(
        "image_path",
        "channel_name",
        "message_id",
        "category",
        "is_medical",
        "total_detections",
        "processed_at",
    )


def _load_results(spark: SparkSession, dataset: str, mode: str) -> DataFrame:
    warehouse = create_warehouse(spark, dataset, "image_detections")
    export_path = new_scratch_path(spark, "results")
    exports.write_detections_json(
        images.enrich_images(_read_detector_outputs(spark, dataset)), export_path
    )
    enrich.load_detections(warehouse, export_path, RUN_TIME, mode)
    return warehouse.read("image_detections")


def load_detections(spark: SparkSession, dataset: str) -> DataFrame:
    """Append the new results to the existing detection table and return the table."""
    return _load_results(spark, dataset, "append")


def replace_detections(spark: SparkSession, dataset: str) -> DataFrame:
    """Upsert the new results into the detection table by image and return the table."""
    return _load_results(spark, dataset, "replace")


def detection_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Export the summary of an enrichment run as JSON and return it."""
    results_df = images.enrich_images(_read_detector_outputs(spark, dataset))
    return exports.write_summary_json(results_df, new_scratch_path(spark, "summary"))


def image_analysis(spark: SparkSession, dataset: str) -> DataFrame:
    """Count total and medical images per category; empty if the detection table is missing."""
    return image_reports.image_analysis(
        read_optional_table(spark, dataset, "image_detections")
    )


def confidence_threshold_sweep(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare categories and medical flags across five confidence thresholds."""
    return image_reports.confidence_threshold_sweep(
        _read_detector_outputs(spark, dataset)
    )


def detected_objects(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one row per external detection that meets the confidence threshold."""
    return images.detected_objects(_read_detector_outputs(spark, dataset))


def objects_by_channel(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate detected objects by channel and class."""
    return image_reports.objects_by_channel(
        images.enrich_images(_read_detector_outputs(spark, dataset))
    )


def detector_agreement(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare the new detector's categories with those already loaded for the same images."""
    results_df = images.enrich_images(_read_detector_outputs(spark, dataset))
    return image_reports.detector_agreement(
        results_df, read_table(spark, dataset, "image_detections")
    )


def engagement_by_image_category(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute average views and engagement per image category."""
    return image_reports.engagement_by_image_category(
        fct_image_detections(spark, dataset)
    )


def product_image_objects(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the objects detected in the photos of messages that mention each product."""
    detections_df = read_table(spark, dataset, "image_detections")
    return image_reports.product_image_objects(
        raw_messages(spark, dataset), detections_df
    )
