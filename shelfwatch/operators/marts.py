"""The star schema: channel and date dimensions, message and image detection fact tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch import vocabulary
from shelfwatch.functions.dates import to_calendar_date, utc_literal
from shelfwatch.functions.keys import surrogate_key
from shelfwatch.functions.numbers import rounded_ratio, total
from shelfwatch.functions.text import content_category
from shelfwatch.operators.staging import filter_dated

SECONDS_PER_DAY = 86_400

# Day and month names are padded to the longest name to match SQL warehouse formatting.
_NAME_WIDTH = 9


def _aggregate_by_channel(staged: DataFrame, *keys: Column) -> DataFrame:
    return staged.groupBy("channel_name", "channel_type", *keys).agg(
        F.min("message_date").alias("first_post_date"),
        F.max("message_date").alias("last_post_date"),
        F.count("*").alias("posts"),
        F.sum("views").alias("views"),
    )


def channel_days(staged: DataFrame) -> DataFrame:
    """Pre-aggregate messages by channel and ``post_day`` for the channel dimension."""
    return _aggregate_by_channel(
        staged, to_calendar_date(F.col("message_date")).alias("post_day")
    )


def dim_channels(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Build one row per channel with its type, active period, post count and average views.

    ``days_active`` counts whole 24-hour periods from first to last post, plus one.
    """
    return channels_of_days(_aggregate_by_channel(staged), as_of)


def channels_of_days(partial_aggregates: DataFrame, as_of: datetime) -> DataFrame:
    """Roll up :func:`channel_days` into the channel dimension, avoiding a scan of the messages."""
    channels = partial_aggregates.groupBy("channel_name", "channel_type").agg(
        F.min("first_post_date").alias("first_post_date"),
        F.max("last_post_date").alias("last_post_date"),
        F.sum("posts").alias("total_posts"),
        rounded_ratio(F.sum("views"), F.sum("posts")).alias("avg_views"),
    )
    active_interval = F.col("last_post_date") - F.col("first_post_date")
    days_active = F.extract(F.lit("DAY"), active_interval).cast("bigint") + 1
    return channels.select(
        surrogate_key(F.col("channel_name")).alias("channel_key"),
        "*",
        days_active.alias("days_active"),
        rounded_ratio(F.col("total_posts"), F.coalesce(days_active, F.lit(1))).alias(
            "posts_per_day"
        ),
        utc_literal(as_of).alias("updated_at"),
    )


def dim_dates(
    rows: DataFrame, first: str = "message_date", last: str = "message_date"
) -> DataFrame:
    """Build one row per day from the minimum of column ``first`` to the maximum of ``last``."""
    days = F.sequence(to_calendar_date(F.min(first)), to_calendar_date(F.max(last)))
    day = F.col("date_full")
    is_weekend = F.weekday(day) >= 5
    return (
        rows.agg(days.alias("days"))
        .select(F.explode("days").alias("date_full"))
        .select(
            surrogate_key(day).alias("date_key"),
            day,
            (F.unix_date(day).cast("bigint") * SECONDS_PER_DAY).alias("date_epoch"),
            F.dayofyear(day).alias("day_of_year"),
            (F.dayofweek(day) - 1).alias("day_of_week"),
            F.rpad(F.date_format(day, "EEEE"), _NAME_WIDTH, " ").alias("day_name"),
            F.weekofyear(day).alias("week_of_year"),
            F.month(day).alias("month_number"),
            F.rpad(F.date_format(day, "MMMM"), _NAME_WIDTH, " ").alias("month_name"),
            F.quarter(day).alias("quarter"),
            F.year(day).alias("year"),
            is_weekend.alias("is_weekend"),
            F.trunc(day, "month").alias("first_day_of_month"),
            F.last_day(day).alias("last_day_of_month"),
            F.when(is_weekend, "Weekend").otherwise("Weekday").alias("day_type"),
        )
    )


def dates_of_channels(channels: DataFrame) -> DataFrame:
    """Build the date dimension from the channel dimension, avoiding a scan of the messages."""
    return dim_dates(channels, "first_post_date", "last_post_date")


def with_message_metrics(staged: DataFrame) -> DataFrame:
    """Add ``has_text`` and ``total_engagement``, the sum of views, forwards and replies."""
    engagement = F.col("views").cast("bigint") + F.col("forwards") + F.col("replies")
    return staged.withColumns(
        {"has_text": F.col("message_length") > 0, "total_engagement": engagement}
    )


def fct_messages(
    staged: DataFrame, as_of: datetime, by_channel: bool = False
) -> DataFrame:
    """Build one row per dated message, with dimension keys, engagement and a content category.

    Dimension keys are hashes of the row's own values, so no join or shuffle is needed.
    With ``by_channel`` the channel is part of ``message_key``, for ids that repeat across channels.
    """
    natural_key = ["channel_name"] * by_channel + ["message_id", "message_date"]
    return with_message_metrics(filter_dated(staged)).select(
        surrogate_key(*map(F.col, natural_key)).alias("message_key"),
        "message_id",
        surrogate_key(F.col("channel_name")).alias("channel_key"),
        surrogate_key(to_calendar_date(F.col("message_date"))).alias("date_key"),
        "message_text",
        "message_length",
        "views",
        "forwards",
        "replies",
        "has_media",
        "image_path",
        "has_text",
        "total_engagement",
        content_category(F.col("message_text")).alias("content_category"),
        utc_literal(as_of).alias("updated_at"),
    )


def category_label(category: Column) -> Column:
    """Map an image category to its display label. Null and unknown categories map to 'Other'."""
    labels = [
        F.when(category == name, label)
        for name, label in vocabulary.IMAGE_CATEGORIES.items()
    ]
    return F.coalesce(*labels, F.lit(vocabulary.IMAGE_CATEGORIES["other"]))


def with_detection_labels(detections: DataFrame) -> DataFrame:
    """Add the human-readable ``category_label`` and ``medical_flag`` to detection rows."""
    return detections.withColumns(
        {
            "category_label": category_label(F.col("category")),
            "medical_flag": F.when(F.col("is_medical"), "Medical").otherwise(
                "Non-Medical"
            ),
        }
    )


def fct_image_detections(
    detections: DataFrame, message_facts: DataFrame, by_channel: bool = False
) -> DataFrame:
    """Left join detections to their message's dimension keys and metrics, null if unmatched.

    With ``by_channel`` the join also matches on channel.
    """
    message_cols = [
        "channel_key",
        "date_key",
        "views",
        "forwards",
        "replies",
        "total_engagement",
    ]
    messages = message_facts.select(F.col("message_id").alias("_id"), *message_cols)
    join_condition = F.col("message_id") == F.col("_id")
    if by_channel:
        join_condition &= surrogate_key(F.trim("channel_name")) == F.col("channel_key")
    return (
        with_detection_labels(detections.join(messages, join_condition, "left"))
        .withColumnRenamed("category", "image_category")
        .select(
            "detection_id",
            "message_id",
            *message_cols,
            "image_path",
            "image_category",
            "is_medical",
            "total_detections",
            "object_counts",
            "top_objects",
            "category_label",
            "medical_flag",
            "processed_at",
        )
    )


def channel_fact_totals(channels: DataFrame, message_facts: DataFrame) -> DataFrame:
    """Add each channel's ``fact_rows`` and ``total_engagement`` to the channel dimension."""
    totals = message_facts.groupBy("channel_key").agg(
        F.count("*").alias("fact_rows"),
        total("total_engagement").alias("total_engagement"),
    )
    return channels.join(totals, "channel_key", "left").fillna(
        0, ["fact_rows", "total_engagement"]
    )
