"""Parse data lake files into typed, validated message records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import parse_utc, utc_literal
from shelfwatch.functions.json_values import (
    parse_json_array,
    is_json,
    unescape_numbers,
    escape_numbers,
    cast_variant_strict,
)
from shelfwatch.schemas import RECORD_FIELDS

MAX_CHANNEL_LENGTH = 100

# Maps each record field to its type in the lake and the default used when its key is missing.
FIELD_TYPES = {
    "message_id": ("BIGINT", None),
    "channel_name": ("STRING", None),
    "message_date": ("STRING", None),
    "message_text": ("STRING", ""),
    "has_media": ("BOOLEAN", False),
    "image_path": ("STRING", None),
    "views": ("INT", 0),
    "forwards": ("INT", 0),
    "replies": ("INT", 0),
}

_VARIANT_STRUCT_DDL = f"STRUCT<{', '.join(f'{name}: VARIANT' for name in FIELD_TYPES)}>"


def parse_lake_files(files: DataFrame) -> DataFrame:
    """Parse each file's ``content`` as a JSON array, collecting records and errors in one pass.

    Returns one row per array element, or a single row for a file with no elements. The other input
    columns are passed through. Adds ``record_index``, the record fields and ``raw_data`` (the full
    object), all null unless the element is an object, and ``problem``, null unless the file is
    unreadable. Use :func:`lake_records` and :func:`unreadable_files` to split the result.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    text = F.col("_text")
    content = escape_numbers(F.try_validate_utf8(F.col("content").cast("string")))
    parsed = files.select(*passthrough_cols, content.alias("_text"))
    parsed = parsed.withColumn("_elements", parse_json_array(text))
    parse_error = F.when(
        F.col("_elements").isNull(),
        F.when(text.rlike(r"\A[ \t\r\n]*\z"), "empty")
        .when(is_json(text), "not_array")
        .otherwise("invalid_json"),
    )
    elements = parsed.select(
        *passthrough_cols, "_elements", parse_error.alias("problem")
    ).select(
        *passthrough_cols,
        "problem",
        F.posexplode_outer("_elements").alias("record_index", "_element"),
    )
    objects = elements.withColumn(
        "_members", F.from_json("_element", _VARIANT_STRUCT_DDL)
    )
    field_exprs = {
        "record_index": F.col("record_index"),
        **{
            name: _extract_field(F.col("_members")[name], *spec)
            for name, spec in FIELD_TYPES.items()
        },
        "raw_data": unescape_numbers(F.col("_element")),
    }
    is_object = F.col("_element").startswith("{")
    record_cols = [
        F.when(is_object, expr).alias(name) for name, expr in field_exprs.items()
    ]
    return objects.select(*passthrough_cols, *record_cols, "problem")


def _extract_field(variant: Column, data_type: str, default: object) -> Column:
    """Cast a field. A missing key yields ``default``; an explicit null or wrong type yields null."""
    return F.when(variant.isNull(), F.lit(default)).otherwise(
        cast_variant_strict(variant, data_type)
    )


def lake_records(parsed: DataFrame) -> DataFrame:
    """Return the records from :func:`parse_lake_files` output."""
    return parsed.filter(F.col("record_index").isNotNull()).drop("problem")


def unreadable_files(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the files in :func:`parse_lake_files` output that aren't a single valid JSON array."""
    unreadable = parsed.filter(F.col("problem").isNotNull())
    return unreadable.select("file_path", "problem", "size_bytes", *extra_cols)


def coerce_records(records: DataFrame, loaded_at: Column | datetime) -> DataFrame:
    """Conform records to the raw table schema: a UTC date, ``scraped_at`` and ``raw_data``.

    Malformed dates become null. For records that didn't come from a file, ``raw_data`` is built by
    serializing the nine record fields.
    """
    if "raw_data" not in records.columns:
        records = records.withColumn("raw_data", record_json())
    return records.withColumns(
        {
            "message_date": parse_utc(F.col("message_date")),
            "scraped_at": (
                utc_literal(loaded_at) if isinstance(loaded_at, datetime) else loaded_at
            ),
        }
    )


def record_json() -> Column:
    """Serialize the nine record fields as JSON, keeping nulls as they differ from missing keys."""
    return F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false"})


def rejection_reason(max_channel_length: int | None = MAX_CHANNEL_LENGTH) -> Column:
    """Return the reason a record violates the message table's constraints, or null if valid."""
    reason = F.when(F.col("message_id").isNull(), "null_id")
    reason = reason.when(F.col("channel_name").isNull(), "null_channel")
    if max_channel_length is None:
        return reason
    return reason.when(F.length("channel_name") > max_channel_length, "long_channel")


def split_valid_records(
    records: DataFrame, max_channel_length: int | None = MAX_CHANNEL_LENGTH
) -> tuple[DataFrame, DataFrame]:
    """Split records into valid and rejected DataFrames. Rejected records get a ``reason``."""
    reason = rejection_reason(max_channel_length)
    rejected = records.filter(reason.isNotNull()).withColumn("reason", reason)
    return records.filter(reason.isNull()), rejected
