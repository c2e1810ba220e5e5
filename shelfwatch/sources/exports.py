"""CSV and JSON exports of image detection results.

Each export writes part files to a new directory under its path. Once the write completes, the
``_current`` pointer file is updated to reference that directory. A failed run therefore leaves
the previous export intact, and old exports are never deleted.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators.image_reports import detection_summary
from shelfwatch.session import checkpoint
from shelfwatch.sources.storage import StoragePath
from shelfwatch.sources.tables import empty_dataframe
from shelfwatch.vocabulary import IMAGE_CATEGORIES

# Standard CSV: embedded quotes are doubled, and whitespace and line breaks are preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_KEEP_NULLS = {"ignoreNullFields": "false"}
_POINTER, _RUN_PREFIX = "_current", "export-"


def resolve_export_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest completed export, or ``path`` itself if there is none."""
    pointer_file = StoragePath(spark, f"{path}/{_POINTER}")
    return f"{path}/{pointer_file.read_text()}" if pointer_file.exists() else path


def _write_export(rows: DataFrame, path: str, file_format: str, **options: str) -> None:
    """Write a new current export. Raises ``FileExistsError`` if ``path`` has unrelated files."""
    spark = rows.sparkSession
    run_dir = f"{_RUN_PREFIX}{uuid.uuid4().hex}"
    existing_names = StoragePath(spark, path).names()
    if not all(name.startswith((_POINTER, _RUN_PREFIX)) for name in existing_names):
        raise FileExistsError(f"{path} holds something other than earlier exports")
    rows.write.options(**options).save(f"{path}/{run_dir}", file_format)
    StoragePath(spark, f"{path}/{_POINTER}").replace_text(run_dir)


def write_detections_csv(
    results_df: DataFrame, path: str, simple: bool = False
) -> None:
    """Write full or simple results as CSV with a header, serializing nested columns as JSON."""
    if simple:
        classes_json = F.to_json("object_classes").alias("object_classes")
        columns = ["category", "total_detections", classes_json]
    else:
        columns = [
            "image_path",
            "category",
            "is_medical",
            "total_detections",
            F.to_json("object_counts").alias("object_counts"),
            F.to_json("top_objects", _KEEP_NULLS).alias("top_objects_json"),
        ]
    export_df = results_df.select("message_id", "channel", *columns)
    _write_export(export_df, path, "csv", **CSV_OPTIONS)


def write_detections_json(results_df: DataFrame, path: str) -> None:
    """Write results as JSON Lines, preserving nested fields."""
    _write_export(results_df, path, "json", **_KEEP_NULLS)


def read_detections_json(
    spark: SparkSession, path: str, schema: str = schemas.IMAGE_RESULTS
) -> DataFrame:
    """Read results from an export directory or a single file containing a JSON array.

    A missing path returns an empty DataFrame. Malformed JSON raises an error rather than
    producing partial results.
    """
    source_path = StoragePath(spark, path)
    if not source_path.exists():
        return empty_dataframe(spark, schema)
    if source_path.is_file():
        return spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    return spark.read.json(resolve_export_path(spark, path), schema, mode="FAILFAST")


def write_summary_json(results_df: DataFrame, path: str) -> DataFrame:
    """Write the run summary as one JSON object and return it as a single-row DataFrame.

    The JSON has a map of non-zero category counts; the DataFrame has one column per category.
    """
    summary_df = checkpoint(detection_summary(results_df))
    category_counts = F.map_from_arrays(
        F.lit(list(IMAGE_CATEGORIES)), F.array(*IMAGE_CATEGORIES)
    )
    export_df = summary_df.select(
        "total_images_processed",
        F.map_filter(category_counts, lambda _, image_count: image_count > 0).alias(
            "categories"
        ),
        "medical_images",
        "total_detections",
        "avg_detections_per_image",
    )
    _write_export(export_df, path, "json")
    return summary_df
