"""Hilbert curve sharding, which enables file skipping for filters on any of several columns.

Each dimension is bucketed into quantile cells with roughly equal row counts. The curve always
moves between adjacent cells, so a contiguous segment of it covers a compact range in every
dimension.
"""

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.columns import count_bounds_below, unique_column_name
from shelfwatch.llm.positions import with_prefix_sums
from shelfwatch.operators.arguments import require_between
from shelfwatch.session import checkpoint_table, temporary_scratch, temporary_table

RECORD_HEADER_BYTES = 8


def record_size(text: Column | str) -> Column:
    """Return a document's size in a shard: its UTF-8 byte length (0 if null) plus the header."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_HEADER_BYTES


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    balance: Literal["rows", "bytes"] = "rows",
    bits: int = 8,
    size: Column | None = None,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, a gapless 0-based position within the shard.

    Shards are consecutive segments of a Hilbert curve with ``2 ** bits`` cells per dimension. When
    balancing by ``rows``, their row counts differ by at most one. When balancing by ``bytes``, each
    shard is within one row's ``size`` of the mean; ``size`` must be positive and defaults to
    :func:`record_size` of ``text``.

    Nulls fall in a dimension's first cell. Rows within a cell are ordered by the dimensions and
    then ``doc_id``, and may span shards, as may duplicate rows. Small inputs leave some shards
    empty. Rows are never split, so when balancing by ``bytes``, a text the size of several shards
    leaves the following shards empty.
    """
    require_between("shards", shards, 1, 1 << 16)
    require_between("bits", bits, 1, 12)
    require_between("bits times dimensions", bits * len(dimensions), 1, 63)
    weight = {"rows": F.lit(1), "bytes": record_size("text") if size is None else size}[
        balance
    ]
    curve_col, position_col, offset_col = (
        unique_column_name(docs, name) for name in ("_curve", "_place", "_before")
    )
    with temporary_table(docs) as stored_df:
        row_count, total_weight = stored_df.agg(F.count("*"), F.sum(weight)).first()
        cells = [
            _quantile_cell(stored_df, dimension, 1 << bits, row_count)
            for dimension in dimensions
        ]
        ranked_df = with_prefix_sums(
            stored_df.withColumn(curve_col, _hilbert_index_column(cells, bits)),
            [F.col(name) for name in (curve_col, *dimensions, "doc_id")],
            {position_col: F.lit(1), offset_col: weight},
        )
    shard = F.expr(
        f"INT(CAST({offset_col} AS DECIMAL(20)) * {shards} DIV {total_weight or 1})"
    )
    shard_starts = dict(ranked_df.groupBy(shard).agg(F.min(position_col)).collect())
    shard_start = F.lit([shard_starts.get(shard_id, 0) for shard_id in range(shards)])[
        shard
    ]
    output_columns = {
        "curve_index": F.col(curve_col),
        "shard": shard,
        "slot": F.col(position_col) - shard_start,
    }
    return ranked_df.withColumns(output_columns).drop(
        curve_col, position_col, offset_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard.

    Each file holds a contiguous segment of the curve, which keeps its min/max statistics tight.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def build_shard_manifest(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build a pruning manifest: each shard's ``rows`` and each dimension's ``min_``/``max_``."""
    bounds = [
        agg_func(name).alias(f"{agg_func.__name__}_{name}")
        for name in dimensions
        for agg_func in (F.min, F.max)
    ]
    return sharded_df.groupBy("shard").agg(F.count("*").alias("rows"), *bounds)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point, given one row of coordinates per dimension.

    Follows Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.astype(np.int64)
    # Undo each level's reflections and axis swaps, starting from the most significant bit.
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_reflected = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _hilbert_index_column(cells: Sequence[Column], bits: int) -> Column:
    @F.arrow_udf("long")
    def compute_index(*axes: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.stack([axis.to_numpy() for axis in axes]), bits)
        )

    return compute_index(*cells)


def _quantile_cell(
    docs: DataFrame, dimension: str, num_cells: int, row_count: int
) -> Column:
    """Return each row's cell using exact quantiles. Collects one bound per cell to the driver."""
    counts_df = docs.groupBy(F.col(dimension).alias("value")).agg(
        F.count("*").alias("rows")
    )
    # Bucket each value by its middle row, so that a frequent value is separated from the others.
    midpoint_cell = F.expr(
        f"(2 * before + rows) * {num_cells} DIV {2 * max(row_count, 1)}"
    )
    with temporary_scratch(docs.sparkSession, "cells"):
        counts_df = checkpoint_table(counts_df)
        ranked_df = with_prefix_sums(
            counts_df, [F.col("value")], {"before": F.col("rows")}
        )
        cell_bounds = sorted(
            ranked_df.dropna().groupBy(midpoint_cell).agg(F.max("value")).collect()
        )
    cell_ids = [row[0] for row in cell_bounds]
    upper_bounds = [row[1] for row in cell_bounds]
    bound_index = count_bounds_below(
        F.col(dimension), upper_bounds, counts_df.schema["value"].dataType
    )
    return F.when(F.col(dimension).isNull(), 0).otherwise(
        F.lit([*cell_ids, num_cells - 1])[bound_index]
    )
