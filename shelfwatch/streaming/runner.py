"""Helpers for starting streaming queries that write micro-batches to a warehouse."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.plans.warehouse import Warehouse
from shelfwatch.session import session_settings, temporary_scratch

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state store options for a streaming query.

    ``every`` is the trigger interval, such as '1 minute'. If unset, the query processes all
    available data and stops. ``state_partitions`` is fixed on the first run and defaults to the
    session's shuffle partition count.
    """

    every: str | None = None
    state_partitions: int | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


def _stream_settings(spark: SparkSession, options: StreamOptions) -> dict[str, str]:
    """Return the Spark config for a stream. Values set on the session override the defaults."""
    defaults = {
        # Without a watermark, state grows unbounded, so keep it on disk instead of on the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    settings = {
        name: spark.conf.get(name, None) or value for name, value in defaults.items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    return settings


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame], None],
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Start a query that passes each non-empty batch of new and updated rows to ``apply_batch``.

    Offsets and state are stored under ``checkpoints/<name>`` in the warehouse. Each batch is
    materialized first, so multiple actions on it don't reread the source or repeat state updates.
    The materialized copy and the batch's other scratch files are deleted afterwards.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark, name) as scratch_dir:
            batch_df.write.parquet(f"{scratch_dir}/batch")
            materialized_df = spark.read.schema(batch_df.schema).parquet(
                f"{scratch_dir}/batch"
            )
            if row_count := materialized_df.count():
                apply_batch(materialized_df)
        logger.info(
            "%s: batch %d brought %d new or updated rows", name, batch_id, row_count
        )

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with session_settings(stream_df.sparkSession, _stream_settings(spark, options)):
        return writer.start(checkpointLocation=f"{warehouse.folder}/checkpoints/{name}")


def start_upsert_stream(
    warehouse: Warehouse,
    name: str,
    aggregated_df: DataFrame,
    key: Sequence[str],
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Upsert a streaming aggregate into table ``name``, writing only each batch's updated keys."""
    table = warehouse.table(name).create_if_absent(aggregated_df.schema)

    def upsert(batch_df: DataFrame) -> None:
        table.replace(batch_df, batch_df.select(*key))

    return start_stream(warehouse, name, aggregated_df, upsert, options)
