"""Readers for a dataset: a directory with one ``<name>.parquet`` file or directory per input table.

The JSON lake and the photo store are packaged in it as tables with one row per file.
"""

import logging
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.session import checkpoint_table
from shelfwatch.sources.file_tree import (
    BYTES_PER_TASK,
    num_tasks_for_size,
    temporary_tree,
)
from shelfwatch.sources.photos import Photos, with_size_bytes
from shelfwatch.sources.storage import StoragePath, to_exact_glob
from shelfwatch.sources.tables import empty_dataframe

logger = logging.getLogger(__name__)

TABLES = {
    "channel_lists": schemas.CHANNEL_LISTS,
    "source_posts": schemas.SOURCE_POSTS,
    "lake_records": schemas.LAKE_RECORDS,
    "lake_files": schemas.LAKE_FILES,
    "raw_messages": schemas.RAW_MESSAGES,
    "image_files": schemas.IMAGE_FILES,
    "detector_models": schemas.DETECTOR_MODELS,
    "detector_outputs": schemas.DETECTOR_OUTPUTS,
    "image_detections": schemas.IMAGE_DETECTIONS,
    "search_requests": schemas.SEARCH_REQUESTS,
}

TASKS_PER_CORE_AND_BATCH = 8


def table_path(dataset: str, table_name: str) -> str:
    """Return the path of a table in a dataset."""
    return f"{dataset}/{table_name}.parquet"


def table_size(spark: SparkSession, dataset: str, table_name: str) -> int:
    """Return a table's size in bytes."""
    return StoragePath(spark, table_path(dataset, table_name)).size()


def read_table(spark: SparkSession, dataset: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(dataset, table_name)
    )


def read_optional_table(
    spark: SparkSession, dataset: str, table_name: str
) -> DataFrame:
    """Like :func:`read_table`, but warn and return an empty DataFrame if the table is missing."""
    if StoragePath(spark, table_path(dataset, table_name)).exists():
        return read_table(spark, dataset, table_name)
    logger.warning("%s has no table %s", dataset, table_name)
    return empty_dataframe(spark, TABLES[table_name])


def stream_table(spark: SparkSession, dataset: str, table_name: str) -> DataFrame:
    """Read a dataset table as a file stream, with micro-batches sized to the cluster."""
    batch_bytes = (
        TASKS_PER_CORE_AND_BATCH
        * BYTES_PER_TASK
        * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(TABLES[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(to_exact_glob(table_path(dataset, table_name)))


def read_photos(spark: SparkSession, dataset: str) -> Photos:
    """Read the photo store's images directly from the ``image_files`` table."""
    return Photos.in_table(_read_file_table(spark, dataset, "image_files"))


def extract_temp_lake(spark: SparkSession, dataset: str) -> AbstractContextManager[str]:
    """Extract the JSON lake to a temporary directory, as a context manager yielding its root."""
    return _extract_to_temp_dir(spark, dataset, "lake_files")


def extract_temp_photos(
    spark: SparkSession, dataset: str
) -> AbstractContextManager[str]:
    """Extract the photo store to a temporary directory, as a context manager yielding its root."""
    return _extract_to_temp_dir(spark, dataset, "image_files")


def read_lake_inventory(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the inventory for :func:`extract_temp_lake`, so tasks don't list day directories."""
    return _build_inventory(read_table(spark, dataset, "lake_files"))


def read_photo_inventory(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the inventory for :func:`extract_temp_photos`, so tasks don't list channel directories."""
    files_df = read_table(spark, dataset, "image_files")
    return _build_inventory(files_df.withColumnRenamed("image_path", "file_path"))


def _build_inventory(files_df: DataFrame) -> DataFrame:
    """Aggregate to one row per ``file_path``, since duplicate rows are extracted as one file."""
    agg_exprs = (
        F.max(col_name).alias(col_name) for col_name in ("size_bytes", "modified_at")
    )
    return checkpoint_table(
        with_size_bytes(files_df).groupBy("file_path").agg(*agg_exprs)
    )


def _read_file_table(spark: SparkSession, dataset: str, table_name: str) -> DataFrame:
    """Read a table of files and repartition it by size, with at least one partition per core.

    One input split can hold so many small files that processing it would take minutes.
    """
    files_df = read_table(spark, dataset, table_name)
    return files_df.repartition(
        num_tasks_for_size(spark, table_size(spark, dataset, table_name)),
        files_df.columns[0],
    )


def _extract_to_temp_dir(
    spark: SparkSession, dataset: str, table_name: str
) -> AbstractContextManager[str]:
    files_df = read_table(spark, dataset, table_name).withColumnRenamed(
        "image_path", "file_path"
    )
    return temporary_tree(files_df, table_size(spark, dataset, table_name))
