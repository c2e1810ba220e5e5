"""Row deduplication for streaming DataFrames."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows with a flat schema, like ``rows.distinct()`` but tolerant of skew.

    In streaming, unlike in batch, Spark shuffles every duplicate to the task that holds the row's
    state. Streaming input is therefore deduplicated within each Arrow batch before the shuffle.
    """
    if rows.isStreaming:
        rows = rows.mapInArrow(_deduplicate_batches, rows.schema)
    return rows.distinct()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
