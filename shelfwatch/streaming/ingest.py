"""Incremental ingestion: upsert only the lake files that haven't been loaded yet.

A file stream over the lake would index every file in one process and track it indefinitely. This
stream reads file notifications instead: object store events or the lake's own manifests. Files
with no notification, such as those that predate the first run, are discovered by listing the lake
on the executors, and are appended to a Parquet notification log that the stream also reads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch import schemas
from shelfwatch.operators.joins import without_keys
from shelfwatch.operators.ordering import last_per_key
from shelfwatch.operators.records import (
    coerce_records,
    lake_records,
    parse_lake_files,
    split_valid_records,
)
from shelfwatch.plans.load import merge_messages, record_problems
from shelfwatch.plans.warehouse import Warehouse
from shelfwatch.session import checkpoint_table, run_concurrently, temporary_scratch
from shelfwatch.sources.file_tree import read_files
from shelfwatch.sources.lake import FILE_ORDER, is_day_file, list_lake
from shelfwatch.sources.storage import StoragePath, to_exact_glob
from shelfwatch.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    start_stream,
)

# Sort key that determines a message's latest record, regardless of which batch delivers it.
POSITION_COLUMNS = ("modified_at", *FILE_ORDER)


def _notification_log_dir(warehouse: Warehouse) -> str:
    return f"{warehouse.folder}/announced_files"


def announce_files(
    warehouse: Warehouse, lake: str, inventory: DataFrame | None = None
) -> None:
    """Scan the lake and append new or modified day files to the notification log.

    Files already logged with the same size and modification time are skipped. Pass an
    ``inventory`` to avoid listing the lake.
    """
    spark = warehouse.spark
    log_dir = _notification_log_dir(warehouse)
    with temporary_scratch(spark, "announce"):
        files = list_lake(spark, lake, inventory=inventory)
        if StoragePath(spark, log_dir).exists():
            logged_files = spark.read.schema(schemas.INVENTORY).parquet(log_dir)
            files = checkpoint_table(without_keys(files, logged_files))
        if not files.isEmpty():
            files.write.parquet(log_dir, mode="append")


def ingest_incremental(
    warehouse: Warehouse,
    lake: str,
    arrival_times: DataFrame | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    watch: bool = True,
    notifications: DataFrame | None = None,
    inventory: DataFrame | None = None,
) -> StreamingQuery:
    """Upsert each new lake file into ``raw_messages``, quarantining data that can't be loaded.

    Each message takes its latest record, ordered by file modification time, path and position in
    the file. Its ``scraped_at`` is the modification time of the earliest file that contained it.
    Copying a lake resets these times; ``arrival_times`` (``file_path``, ``modified_at``) can
    restore them.

    ``notifications`` is a stream of ``file_path``, ``size_bytes`` and ``modified_at`` that may be
    out of order and contain duplicates. With it, a trigger's cost depends only on its new files,
    and the lake is scanned once to backfill existing files. Without it, the lake is scanned on
    every start and trigger.

    If ``inventory`` is given, it is scanned at startup and the lake is never listed.
    ``watch=False`` also disables listing; register other files with :func:`announce_files`.
    """
    spark = warehouse.spark
    log_dir = _notification_log_dir(warehouse)
    warehouse.table("raw_messages").create_if_absent(schemas.RAW_MESSAGES)
    files = spark.readStream.schema(schemas.INVENTORY).parquet(to_exact_glob(log_dir))
    should_poll = watch and notifications is None and inventory is None
    if notifications is None:
        # Heartbeat rows with no file force a batch on every trigger, so the lake can be polled.
        heartbeats = spark.readStream.load(format="rate", numPartitions=1)
        stream_name = "ingest_lake"
        files = files.unionByName(heartbeats.select(), allowMissingColumns=True)
    else:
        notified_files = notifications.select(*files.columns).filter(
            is_day_file(F.col("file_path"))
        )
        # Deduplication state lives on disk, and each batch looks up only its own files.
        stream_name = "ingest_notified"
        files = files.union(notified_files).dropDuplicates()

    def apply_batch(batch_df: DataFrame) -> None:
        new_files = batch_df.dropna(subset="file_path")
        if not new_files.isEmpty():
            _load_files(warehouse, lake, new_files, arrival_times)
        if should_poll and options.every:
            announce_files(warehouse, lake)

    if (
        should_poll
        or inventory is not None
        or (watch and not StoragePath(spark, log_dir).exists())
    ):
        announce_files(warehouse, lake, inventory)
    return start_stream(warehouse, stream_name, files, apply_batch, options)


def _load_files(
    warehouse: Warehouse, lake: str, files: DataFrame, arrival_times: DataFrame | None
) -> None:
    """Load each file once, using its latest notification. Record deleted files as 'missing'."""
    files = last_per_key(files, ["file_path"], ["modified_at", "size_bytes"])
    if arrival_times is not None:
        time_overrides = arrival_times.select(
            "file_path", F.col("modified_at").alias("arrived_at")
        )
        files = files.join(time_overrides, "file_path", "left")
        files = files.withColumn("modified_at", F.coalesce("arrived_at", "modified_at"))
    contents = read_files(files, lake, missing_ok=True).withColumn(
        "is_gone", F.isnull("content")
    )
    problem = F.when(F.col("is_gone"), "missing").otherwise(F.col("problem"))
    parsed_df = checkpoint_table(
        parse_lake_files(contents).withColumn("problem", problem)
    )
    valid_df, rejected_df = split_valid_records(lake_records(parsed_df))
    run_concurrently(
        warehouse.spark,
        lambda: _upsert(warehouse, coerce_records(valid_df, F.col("modified_at"))),
        lambda: record_problems(warehouse, "raw_messages", parsed_df, rejected_df),
    )


def _upsert(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Upsert records into ``raw_messages``, regardless of the order in which they arrive.

    ``ingest_positions`` tracks the source position of each stored row. It is written last, so a
    replayed batch resolves conflicts exactly as it did the first time.
    """
    if incoming.isEmpty():
        return
    message_ids = incoming.select("message_id")
    incoming_positions = incoming.select("message_id", *POSITION_COLUMNS)
    positions_table = warehouse.table("ingest_positions").create_if_absent(
        incoming_positions.schema
    )
    existing_positions = checkpoint_table(positions_table.find(message_ids))

    def merge(existing_df: DataFrame) -> DataFrame:
        value_columns = [
            name
            for name in existing_df.columns
            if name not in ("message_id", "scraped_at")
        ]
        positioned_df = existing_df.join(existing_positions, "message_id", "left")
        return (
            positioned_df.unionByName(incoming.select(*positioned_df.columns))
            .groupBy("message_id")
            .agg(
                F.max_by(F.struct(*value_columns), F.struct(*POSITION_COLUMNS)).alias(
                    "last"
                ),
                F.min("scraped_at").alias("scraped_at"),
            )
            .select("message_id", "last.*", "scraped_at")
        )

    merge_messages(warehouse, "raw_messages", message_ids, merge)
    latest_positions = last_per_key(
        existing_positions.unionByName(incoming_positions),
        ["message_id"],
        POSITION_COLUMNS,
    )
    positions_table.replace(latest_positions, message_ids, found=existing_positions)
