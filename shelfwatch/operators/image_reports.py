"""Reports on detected image content and how it relates to views."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import detections as D
from shelfwatch.functions.detections import DEFAULT_RULES, ImageRules
from shelfwatch.functions.json_values import parse_json_object
from shelfwatch.functions.numbers import total
from shelfwatch.operators.merges import image_key
from shelfwatch.operators.ordering import last_per_key
from shelfwatch.operators.products import product_mentions
from shelfwatch.vocabulary import IMAGE_CATEGORIES, PRODUCTS

LOAD_ORDER = ("processed_at", "detection_id")
SWEEP_PERCENTS = (10, 25, 50, 75, 90)


def detection_summary(results: DataFrame) -> DataFrame:
    """Summarize an enrichment run in one row: images per category, medical images, detections."""
    return results.agg(
        F.count("*").alias("total_images_processed"),
        *(
            F.count_if(F.col("category") == name).alias(name)
            for name in IMAGE_CATEGORIES
        ),
        F.count_if("is_medical").alias("medical_images"),
        total("total_detections").alias("total_detections"),
        F.coalesce(F.avg("total_detections"), F.lit(0.0)).alias(
            "avg_detections_per_image"
        ),
    )


def image_analysis(detections: DataFrame) -> DataFrame:
    """Count all and medical detection rows per category, largest first, with the overall total."""
    category_counts = detections.groupBy("category").agg(
        F.count("*").alias("images"), F.count_if("is_medical").alias("medical_images")
    )
    total_images = F.sum("images").over(Window.partitionBy())
    with_total = category_counts.coalesce(1).withColumn("total_images", total_images)
    return with_total.orderBy(F.desc("images"), "category")


def confidence_threshold_sweep(
    detector_output: DataFrame,
    percents: Sequence[int] = SWEEP_PERCENTS,
    rules: ImageRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the category distribution at each confidence threshold in a single scan.

    ``changed_images`` counts images whose category differs from that at ``rules.threshold``.
    """
    all_detections = F.col("detections")
    confident_detections = F.col("kept")
    return (
        detector_output.withColumn(
            "kept", D.filter_by_confidence(all_detections, rules.threshold)
        )
        .select(
            all_detections,
            D.image_category(confident_detections, rules).alias("usual_category"),
        )
        .withColumn("threshold_percent", F.explode(F.lit(list(percents))))
        .withColumn(
            "kept",
            D.filter_by_confidence(all_detections, F.col("threshold_percent") / 100),
        )
        .withColumn("category", D.image_category(confident_detections, rules))
        .groupBy("threshold_percent", "category")
        .agg(
            F.count("*").alias("images"),
            F.count_if(D.is_medical(confident_detections, rules)).alias(
                "medical_images"
            ),
            F.sum(F.size(confident_detections)).alias("detections"),
            F.count_if(F.col("category") != F.col("usual_category")).alias(
                "changed_images"
            ),
        )
    )


def objects_by_channel(results: DataFrame) -> DataFrame:
    """Count objects and images per channel and class, with the share of the channel's images.

    Each window partition is small, holding only one row per detector class.
    """
    exploded = results.select(
        "channel",
        F.posexplode_outer("object_counts").alias("index", "detected_class", "objects"),
    )
    # Count each image once, by its first row or, if it has no objects, its single null-class row.
    is_first_row = F.coalesce("index", F.lit(0)) == 0
    class_counts = exploded.groupBy("channel", "detected_class").agg(
        F.count("*").alias("images"),
        F.sum("objects").alias("objects"),
        F.count_if(is_first_row).alias("_firsts"),
    )
    channel_image_count = F.sum("_firsts").over(Window.partitionBy("channel"))
    return (
        class_counts.withColumn("image_share", F.col("images") / channel_image_count)
        .filter(F.col("detected_class").isNotNull())
        .drop("_firsts")
    )


def detector_agreement(results: DataFrame, detections: DataFrame) -> DataFrame:
    """Compare new results with each image's latest loaded row, grouped by old and new category.

    High disagreement suggests that images scored only by the old detector are worth rescoring.
    """
    join_key = image_key().alias("image_key")
    latest_loaded = last_per_key(
        detections.select("*", join_key), ["image_key"], LOAD_ORDER
    ).alias("old")
    return (
        latest_loaded.join(results.select("*", join_key).alias("new"), "image_key")
        .groupBy(F.col("old.category").alias("loaded_category"), "new.category")
        .agg(
            F.count("*").alias("images"),
            F.count_if(F.expr("new.is_medical AND NOT old.is_medical")).alias(
                "became_medical"
            ),
            F.count_if(F.expr("old.is_medical AND NOT new.is_medical")).alias(
                "ceased_medical"
            ),
            F.avg(F.expr("double(new.total_detections) - old.total_detections")).alias(
                "avg_gain"
            ),
        )
    )


def engagement_by_image_category(image_facts: DataFrame) -> DataFrame:
    """Average views and engagement per image category, using each image's latest loaded row."""
    report_cols = ["category_label", "channel_key", "views", "total_engagement"]
    keyed_facts = image_facts.select(
        image_key().alias("image_key"), *LOAD_ORDER, *report_cols
    )
    return (
        last_per_key(keyed_facts, ["image_key"], LOAD_ORDER)
        .groupBy("category_label")
        .agg(
            F.count("*").alias("images"),
            F.count("channel_key").alias("matched_images"),
            F.avg("views").alias("avg_views"),
            F.avg("total_engagement").alias("avg_engagement"),
        )
    )


def _variant_to_bigint(value: Column) -> Column:
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint")
    )


def product_image_objects(
    raw_messages: DataFrame, detections: DataFrame, products: Sequence[str] = PRODUCTS
) -> DataFrame:
    """Count messages and objects, and average views, per mentioned product and detected class.

    Uses the latest loaded detection row for each message.
    """
    message_detections = detections.filter(F.col("message_id").isNotNull())
    latest_detections = last_per_key(
        message_detections.select("message_id", *LOAD_ORDER, "object_counts"),
        ["message_id"],
        LOAD_ORDER,
    )
    class_counts = F.explode(parse_json_object(F.col("object_counts"))).alias(
        "detected_class", "count"
    )
    mentions = product_mentions(raw_messages, products).select(
        "message_id", "product", "views"
    )
    return (
        mentions.join(latest_detections, "message_id")
        .select("product", "views", class_counts)
        .withColumn("objects", _variant_to_bigint(F.col("count")))
        .filter(F.col("objects") > 0)
        .groupBy("product", "detected_class")
        .agg(
            F.count("*").alias("messages"),
            F.sum("objects").alias("objects"),
            F.avg("views").alias("avg_views"),
        )
    )
