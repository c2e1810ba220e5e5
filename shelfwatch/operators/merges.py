"""Key-based merges and upserts. DataFrames are unordered, so merges take ordering columns."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import lake_day, utc_literal
from shelfwatch.functions.keys import normalize_path_separators, path_message_id
from shelfwatch.operators.joins import join_aggregate, without_keys
from shelfwatch.operators.ordering import first_per_key, last_per_key, with_row_number
from shelfwatch.schemas import RECORD_FIELDS

MESSAGE_KEY = ("message_id",)
CHANNEL_MESSAGE_KEY = ("channel_name", "message_id")
LAKE_KEY = ("lake_day", "channel_name", "message_id")


def prepare_lake_records(records: DataFrame) -> DataFrame:
    """Keep records with a non-zero id and a non-empty channel name, and add ``lake_day``."""
    valid_records = records.filter(
        (F.col("message_id") != 0) & (F.col("channel_name") != "")
    )
    return valid_records.withColumn("lake_day", lake_day(F.col("message_date")))


def merge_keep_first(
    existing: DataFrame,
    incoming: DataFrame,
    order: Sequence[str],
    key: Sequence[str] = LAKE_KEY,
) -> DataFrame:
    """Insert the first incoming row of each new key, leaving existing rows unchanged."""
    inserts = without_keys(first_per_key(incoming, key, order), existing.select(*key))
    return existing.unionByName(inserts.select(*existing.columns))


def upsert_messages(
    existing: DataFrame,
    incoming: DataFrame,
    order: Sequence[str],
    key: Sequence[str] = MESSAGE_KEY,
) -> DataFrame:
    """Upsert the latest incoming row for each key. Incoming nulls overwrite existing values.

    ``scraped_at`` is preserved from the existing row, falling back to the key's first incoming row.
    """
    payload = F.struct(
        *(name for name in existing.columns if name not in (*key, "scraped_at"))
    )
    source = incoming.groupBy(*key).agg(
        F.max_by(payload, F.struct(*order)).alias("_new"),
        F.min_by("scraped_at", F.struct(*order)).alias("_arrived_at"),
    )
    target = existing.select(*key, "scraped_at", payload.alias("_old"))
    merged = target.join(source, list(key), "full").select(
        *key,
        F.coalesce("scraped_at", "_arrived_at").alias("scraped_at"),
        F.coalesce("_new", "_old").alias("_fields"),
    )
    return merged.select(*key, "scraped_at", "_fields.*").select(*existing.columns)


def classify_upsert_changes(
    existing: DataFrame,
    incoming: DataFrame,
    order: Sequence[str],
    key: Sequence[str] = MESSAGE_KEY,
) -> DataFrame:
    """Classify the change that :func:`upsert_messages` would make for each incoming key.

    ``action`` is 'insert', 'update', or 'none' if the record fields are unchanged, and
    ``versions`` counts the key's incoming rows.
    """
    payload = F.struct(*(name for name in RECORD_FIELDS if name not in key))
    source = incoming.groupBy(*key).agg(
        F.max_by(payload, F.struct(*order)).alias("_new"),
        F.count("*").alias("versions"),
    )
    action = (
        F.when(F.col("_old").isNull(), "insert")
        .when(F.col("_old") == F.col("_new"), "none")
        .otherwise("update")
    )
    joined = source.join(
        existing.select(*key, payload.alias("_old")), list(key), "left"
    )
    return joined.select(*key, action.alias("action"), "versions")


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row of either input with its new count and the change in that count.

    ``_copies`` is the count in ``after`` and ``_change`` is its difference from ``before``. Rows are
    compared on all columns with null-safe equality.
    """
    signed = after.withColumn("_sign", F.lit(1)).unionByName(
        before.withColumn("_sign", F.lit(-1))
    )
    return signed.groupBy(*after.columns).agg(
        F.count_if(F.col("_sign") > 0).alias("_copies"), F.sum("_sign").alias("_change")
    )


def flag_shared_ids(messages: DataFrame) -> DataFrame:
    """Add ``shares_id``: whether another row has the same ``message_id``."""
    duplicate_ids = messages.groupBy("message_id").count().filter(F.col("count") > 1)
    joined = join_aggregate(messages, duplicate_ids, MESSAGE_KEY)
    return joined.select(
        *messages.columns, F.col("count").isNotNull().alias("shares_id")
    )


def to_serving_rows(messages: DataFrame) -> DataFrame:
    """Project messages to the serving schema: drop ``raw_data``, default ``has_media`` to false."""
    return messages.select(*RECORD_FIELDS, "scraped_at").fillna({"has_media": False})


def replace_messages(
    existing: DataFrame,
    incoming: DataFrame,
    order: Sequence[str],
    key: Sequence[str] = MESSAGE_KEY,
) -> DataFrame:
    """Upsert each key's latest incoming row as the whole serving row, including ``scraped_at``."""
    latest = last_per_key(incoming, key, order)
    unchanged = existing.join(latest, list(key), "left_anti")
    return to_serving_rows(unchanged).unionByName(to_serving_rows(latest))


def to_detection_rows(
    results: DataFrame, as_of: datetime, last_id: int = 0
) -> DataFrame:
    """Convert image results to detection table rows, with ids in path order from ``last_id + 1``."""
    rows = results.select(
        "message_id",
        F.col("channel").alias("channel_name"),
        "image_path",
        "category",
        "is_medical",
        "total_detections",
        F.to_json("object_counts").alias("object_counts"),
        F.to_json("top_objects", {"ignoreNullFields": "false"}).alias("top_objects"),
        utc_literal(as_of).alias("processed_at"),
    )
    numbered = with_row_number(rows, ["image_path"], "_number")
    return numbered.select(
        (F.col("_number") + last_id).alias("detection_id"), *rows.columns
    )


def image_key() -> Column:
    """Return the key that identifies an image: ``image_path`` with normalized separators."""
    return normalize_path_separators(F.col("image_path"))


def image_number() -> Column:
    """Return an integer shared by all rows of an image that increases over time like message ids.

    Uses the message id in the file name. Paths without one are hashed into a negative range.
    """
    return F.coalesce(
        path_message_id(F.col("image_path")), -1 - F.crc32(image_key()) % (1 << 20)
    )


def replace_detections(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert incoming detection rows, replacing all existing rows for the same images."""
    incoming_keys = incoming.select(image_key().alias("image_key"))
    unchanged = without_keys(
        existing.withColumn("image_key", image_key()), incoming_keys
    )
    return unchanged.drop("image_key").unionByName(incoming)
