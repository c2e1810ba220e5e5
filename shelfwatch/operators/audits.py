"""Data quality audits that explain discrepancies between records, tables and the photo store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.json_values import json_type, parse_json_object
from shelfwatch.functions.numbers import total
from shelfwatch.functions.text import extract_mentioned_handles
from shelfwatch.schemas import RECORD_FIELDS


def duplicate_record_ids(records: DataFrame) -> DataFrame:
    """Find duplicate message IDs and classify the cause.

    ``kind`` is 'clash' if several channels use the ID, 'versions' if the message has changed, and
    'redelivery' if the same record was delivered again.
    """
    delivery_counts = (
        records.filter(F.col("message_id").isNotNull())
        .groupBy("message_id", F.trim("channel_name").alias("channel"), "record_seq")
        .count()
    )
    id_stats = delivery_counts.groupBy("message_id").agg(
        F.sum("count").alias("occurrences"),
        F.count("*").alias("versions"),
        F.count_distinct("channel").alias("channels"),
    )
    kind = (
        F.when(F.col("channels") > 1, "clash")
        .when(F.col("versions") > 1, "versions")
        .otherwise("redelivery")
    )
    return id_stats.filter(F.col("occurrences") > 1).withColumn("kind", kind)


def orphan_detections(detections: DataFrame, raw: DataFrame) -> DataFrame:
    """Find detections whose message is unknown, not in the fact table or from another channel."""
    messages = raw.select(
        "message_id", "message_date", F.col("channel_name").alias("message_channel")
    )
    channel = F.col("message_channel")
    problem = (
        F.when(channel.isNull(), "no_message")
        .when((channel == "") | F.col("message_date").isNull(), "not_in_fact")
        .when(F.trim("channel_name") != F.trim(channel), "other_channel")
    )
    return (
        detections.filter(F.col("message_id").isNotNull())
        .join(messages, "message_id", "left")
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .select(
            "detection_id",
            "problem",
            "message_id",
            "channel_name",
            "image_path",
            channel,
        )
    )


def image_link_audit(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Find image paths that are referenced but missing or empty, or stored but never referenced.

    ``files`` must have ``image_path`` and ``size_bytes`` columns.
    """
    link_counts = (
        raw.filter(F.col("image_path").isNotNull()).groupBy("image_path").count()
    )
    problem = (
        F.when(F.col("size_bytes").isNull(), "missing_file")
        .when(F.col("count").isNull(), "unlinked_file")
        .when(F.col("size_bytes") == 0, "empty_file")
    )
    return (
        link_counts.join(files.select("image_path", "size_bytes"), "image_path", "full")
        .filter(problem.isNotNull())
        .select(
            "image_path",
            problem.alias("problem"),
            F.coalesce("count", F.lit(0)).alias("messages"),
            "size_bytes",
        )
    )


def raw_data_key_profile(raw: DataFrame) -> DataFrame:
    """Profile top-level ``raw_data`` keys by JSON type, with counts and first and last seen times."""
    fields = raw.select(
        "scraped_at",
        F.explode(parse_json_object(F.col("raw_data"))).alias("field_name", "value"),
    )
    return (
        fields.groupBy("field_name", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
        )
        .withColumn("is_known", F.col("field_name").isin(*RECORD_FIELDS))
    )


def channel_list_gaps(entries: DataFrame, fetches: DataFrame) -> DataFrame:
    """Find mismatches between the collector's channel lists and the fetched posts.

    ``problem`` is 'no_posts' for a listed handle with no posts, 'unlisted' for a fetched channel
    that is on no list, and 'only_mentioned' for one that posts mention but that is neither listed
    nor fetched. ``entries`` holds the parsed lists. Handles are matched exactly, as in the collector.
    """
    mentions = fetches.select(
        F.explode(extract_mentioned_handles(F.col("post_text"))).alias("handle"),
        "channel_name",
    )
    listed, fetched, mentioned = (
        df.groupBy(F.col(handle_col).alias("handle")).agg(
            F.count_distinct(count_col).alias(output_col)
        )
        for df, handle_col, count_col, output_col in (
            (entries, "handle", "list_id", "lists"),
            (fetches, "channel_name", "post_id", "posts"),
            (mentions, "handle", "channel_name", "mentioned_by"),
        )
    )
    problem = (
        F.when(F.col("lists") > 0, "no_posts")
        .when(F.col("posts") > 0, "unlisted")
        .otherwise("only_mentioned")
    )
    return (
        listed.join(fetched, "handle", "full")
        .join(mentioned, "handle", "full")
        .fillna(0)
        .filter((F.col("lists") == 0) | (F.col("posts") == 0))
        .withColumn("problem", problem)
    )


def reconcile_channels(
    landed: DataFrame, raw: DataFrame, facts: DataFrame, image_facts: DataFrame
) -> DataFrame:
    """Count, per channel, the landed records that reached the raw and fact tables, and their images."""
    image_counts = image_facts.groupBy("message_id").agg(
        F.count("channel_key").alias("images")
    )
    messages = (
        raw.select("message_id", "channel_name", F.lit(True).alias("is_loaded"))
        .join(facts.select("message_id", "total_engagement"), "message_id", "left")
        .join(image_counts, "message_id", "left")
    )
    return (
        landed.select("channel_name", "message_id")
        .join(messages, ["channel_name", "message_id"], "left")
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("landed"),
            F.count("is_loaded").alias("loaded"),
            F.count("total_engagement").alias("facts"),
            total("total_engagement").alias("total_engagement"),
            total("images").alias("images"),
        )
    )
