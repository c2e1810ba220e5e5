"""Distributed prefix sums over a globally sorted table, without a single-partition window."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.batches import lengths_to_offsets
from shelfwatch.llm.columns import unique_column_name
from shelfwatch.session import checkpoint_table


def with_prefix_sums(
    df: DataFrame, order: Sequence[Column], weights: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive integer prefix sum column for each entry of ``weights``, in ``order``.

    Rows are globally sorted, summed within each partition and checkpointed. Only the per-partition
    totals are collected to the driver. Ties keep their input order and may span partitions, so
    ``df`` must be read from materialized files to give retried tasks the same row order.
    """
    tiebreak_col = unique_column_name(df, "_tie")
    partition_col = unique_column_name(df, "_part")
    weight_cols = {
        name: unique_column_name(df, f"_weight_of_{name}") for name in weights
    }
    sorted_df = (
        df.withColumn(tiebreak_col, F.monotonically_increasing_id())
        .orderBy(*order, tiebreak_col)
        .drop(tiebreak_col)
    )
    sums_df = checkpoint_table(
        sorted_df.withColumn(partition_col, F.spark_partition_id())
        .withColumns(
            {weight_cols[name]: weight.cast("long") for name, weight in weights.items()}
        )
        .withColumns(
            {
                name: F.arrow_udf(_exclusive_prefix_sums, "long")(weight_cols[name])
                for name in weights
            }
        ),
        compression="zstd",
    )
    total_rows = (
        sums_df.groupBy(partition_col).agg(*map(F.sum, weight_cols.values())).collect()
    )
    partition_totals = np.zeros(
        (max((row[0] for row in total_rows), default=0) + 1, len(weights)), np.int64
    )
    for partition_id, *totals in total_rows:
        partition_totals[partition_id] = totals
    for name, weight_totals in zip(weights, partition_totals.T):
        offsets = F.expr(
            f"array({', '.join(f'{offset}L' for offset in lengths_to_offsets(weight_totals))})"
        )
        sums_df = sums_df.withColumn(name, F.col(name) + offsets[F.col(partition_col)])
    return sums_df.drop(partition_col, *weight_cols.values())


def _exclusive_prefix_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    running_total = 0
    for weights in batches:
        prefix_sums = running_total + lengths_to_offsets(weights.to_numpy())
        running_total = prefix_sums[-1]
        yield pa.array(prefix_sums[:-1])
