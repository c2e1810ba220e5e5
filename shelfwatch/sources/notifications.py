"""Parse object store creation notifications into lake file listings.

Each notification is one JSON message in the ``value`` column, as delivered by both Spark's text
and Kafka sources.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.dates import parse_utc
from shelfwatch.sources.storage import escape_glob

# The fields needed from Amazon S3 event messages and Google Cloud Storage object resources.
_MESSAGE_SCHEMA = """
    Records ARRAY<STRUCT<
        eventName: STRING, eventTime: STRING, s3: STRUCT<object: STRUCT<key: STRING, size: STRING>>
    >>,
    name STRING, size STRING, updated STRING
"""


def parse_notifications(messages: DataFrame, prefix: str = "") -> DataFrame:
    """Return ``file_path``, ``size_bytes`` and ``modified_at`` of objects created under ``prefix``.

    ``prefix`` is the lake's root within its bucket. Supports S3 events, optionally wrapped in an
    SNS envelope, and Cloud Storage payloads. Other messages, such as test events, are dropped.
    Works on both streaming and batch DataFrames.
    """
    text = F.col("value").cast("string")
    message = F.col("message")
    payload = F.coalesce(F.get_json_object(text, "$.Message"), text)
    s3_events = F.filter(
        message["Records"], lambda event: event["eventName"].contains("ObjectCreated")
    )
    gcs_object = _object_struct(message["name"], message["size"], message["updated"])
    objects = F.coalesce(F.transform(s3_events, _parse_s3_event), F.array(gcs_object))
    folder = f"{prefix.strip('/')}/".lstrip("/")
    return (
        messages.select(F.from_json(payload, _MESSAGE_SCHEMA).alias("message"))
        .select(F.inline(objects))
        .filter(F.col("file_path").startswith(folder))
        .withColumn("file_path", F.substr("file_path", F.lit(len(folder) + 1)))
        .dropna()
    )


def stream_notifications(
    spark: SparkSession, folder: str, prefix: str = ""
) -> DataFrame:
    """Stream notifications from files delivered to ``folder``, with one message per line."""
    return parse_notifications(
        spark.readStream.text(f"{escape_glob(folder)}/*"), prefix
    )


def _parse_s3_event(event: Column) -> Column:
    s3_object = event["s3"]["object"]
    return _object_struct(
        F.try_url_decode(s3_object["key"]), s3_object["size"], event["eventTime"]
    )


def _object_struct(key: Column, size: Column, timestamp: Column) -> Column:
    return F.struct(
        key.alias("file_path"),
        size.try_cast("bigint").alias("size_bytes"),
        parse_utc(timestamp).alias("modified_at"),
    )
