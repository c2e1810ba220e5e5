"""Build per-image results from detector output and find images that still need scoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import detections as D
from shelfwatch.functions.detections import DEFAULT_RULES, ImageRules
from shelfwatch.functions.keys import (
    IMAGE_EXTENSIONS,
    SIMPLE_IMAGE_EXTENSIONS,
    has_extension,
    path_channel,
    path_message_id,
)
from shelfwatch.operators.merges import image_key


def filter_by_extension(
    files: DataFrame, extensions: Sequence[str] = IMAGE_EXTENSIONS
) -> DataFrame:
    """Return the rows whose ``image_path`` has one of the given extensions."""
    return files.filter(has_extension(F.col("image_path"), extensions))


def with_image_keys(images: DataFrame) -> DataFrame:
    """Add ``channel`` and ``message_id`` parsed from ``image_path``, or null where absent."""
    path = F.col("image_path")
    return images.withColumns(
        {"channel": path_channel(path), "message_id": path_message_id(path)}
    )


def enrich_images(
    detector_output: DataFrame, rules: ImageRules = DEFAULT_RULES
) -> DataFrame:
    """Return each image's category, medical flag, counts, top objects and confident detections."""
    detections = F.col("detections")
    images = detector_output.withColumn(
        "detections", D.filter_by_confidence(detections, rules.threshold)
    )
    return with_image_keys(images).select(
        "image_path",
        "channel",
        "message_id",
        D.image_category(detections, rules).alias("category"),
        D.is_medical(detections, rules).alias("is_medical"),
        D.object_counts(detections).alias("object_counts"),
        D.top_objects(detections).alias("top_objects"),
        F.size(detections).alias("total_detections"),
        detections,
    )


def enrich_images_simple(
    detector_output: DataFrame, rules: ImageRules = DEFAULT_RULES
) -> DataFrame:
    """Return the category, detection count and distinct classes of each JPEG or PNG image."""
    return enrich_images(
        filter_by_extension(detector_output, SIMPLE_IMAGE_EXTENSIONS), rules
    ).select(
        "message_id",
        "channel",
        "image_path",
        "category",
        "total_detections",
        D.object_classes(F.col("detections")).alias("object_classes"),
    )


def flatten_results(results: DataFrame) -> DataFrame:
    """Flatten results for display, with comma-separated 'class:count' pairs and top classes."""
    formatted_counts = F.transform(
        F.map_entries("object_counts"),
        lambda entry: F.concat_ws(":", entry["key"], entry["value"].cast("string")),
    )
    return results.select(
        "image_path",
        "channel",
        "message_id",
        "category",
        "is_medical",
        "total_detections",
        F.array_join(formatted_counts, ",").alias("object_counts"),
        F.array_join("top_objects.class", ",").alias("top_classes"),
    )


def detected_objects(
    detector_output: DataFrame, rules: ImageRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per confident detection, with its original array index and image category."""
    confident_detections = D.filter_by_confidence(F.col("detections"), rules.threshold)
    images = with_image_keys(detector_output).withColumn("_kept", confident_detections)
    exploded = images.withColumn(
        "image_category", D.image_category(F.col("_kept"), rules)
    ).select("*", F.posexplode("detections").alias("object_index", "found"))
    return exploded.filter(D.is_confident(F.col("found"), rules.threshold)).select(
        "image_path",
        "object_index",
        "message_id",
        *object_columns("found"),
        "image_category"
    )


def object_columns(detection_col: str) -> list[Column]:
    """Flatten a detection struct into class, confidence and bounding box coordinate columns."""
    detection = F.col(detection_col)
    bbox_cols = ("x1", "y1", "x2", "y2")
    return [
        detection["class"].alias("detected_class"),
        detection["confidence"].alias("confidence_score"),
        *(
            F.get(detection["bbox"], index).alias(name)
            for index, name in enumerate(bbox_cols)
        ),
    ]


def unscored_images(
    images: DataFrame, detections: DataFrame, detector_output: DataFrame
) -> DataFrame:
    """Return the stored images that still need scoring, so that runs can be incremental.

    An image is scored if it has non-null detections in ``detector_output``, or if the detection
    table has a row at least as recent as the file. Adds ``reason``: 'failed', 'changed' or 'new'.
    """
    join_key = image_key().alias("_key")
    attempts = detector_output.groupBy(join_key).agg(
        F.max(F.col("detections").isNotNull()).alias("_answered")
    )
    latest_loads = detections.groupBy(join_key).agg(
        F.max("processed_at").alias("_loaded_at")
    )
    is_scored = F.col("_answered") | (F.col("_loaded_at") >= F.col("modified_at"))
    reason = (
        F.when(F.col("_answered").isNotNull(), "failed")
        .when(F.col("_loaded_at").isNotNull(), "changed")
        .otherwise("new")
    )
    return (
        images.select("*", join_key)
        .join(attempts, "_key", "left")
        .join(latest_loads, "_key", "left")
        .filter(~F.coalesce(is_scored, F.lit(False)))
        .select(*images.columns, reason.alias("reason"))
    )
