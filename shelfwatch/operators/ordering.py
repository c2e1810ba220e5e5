"""Skew-resistant ordering operators that never load a whole group or table into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from shelfwatch.session import checkpoint, checkpoint_table

TOP_N_SALTS = 1024

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered from 1 in ``rank_col``.

    A skewed group is never sent to a single task in full. For a small limit, Spark applies the
    limit per task before the shuffle (``WindowGroupLimit``); for a large one, groups are salted
    and the limit is applied per salt first.
    """

    def take_top_n(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys, *salt_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df, F.pmod(F.xxhash64(*df.columns), F.lit(TOP_N_SALTS))).drop(
            rank_col
        )
    return take_top_n(df)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Each task shuffles only one row per key."""
    return top_per_group(df, keys, [F.asc(name) for name in order], 1, "_place").drop(
        "_place"
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``. Each task shuffles only one row per key."""
    return top_per_group(df, keys, [F.desc(name) for name in order], 1, "_place").drop(
        "_place"
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number by ``order`` as the ``bigint`` column ``output_col``.

    The rows are globally sorted and checkpointed. Each row number is the index within the partition
    plus the sizes of all preceding partitions, so only one count per partition is collected.
    """
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    observation = Observation()
    # One bin per partition makes the histogram exact, and observing it avoids an extra job.
    num_bins = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
    sorted_df = checkpoint(
        df.orderBy(*order)
        .withColumn(output_col, F.monotonically_increasing_id())
        .observe(
            observation,
            F.histogram_numeric(partition_id, F.lit(num_bins)).alias("sizes"),
        )
    )
    sizes = {index: int(size) for index, size in observation.get["sizes"] or ()}
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return sorted_df.withColumn(
        output_col, partition_offset + F.col(output_col) % (1 << _ROW_BITS)
    )


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse consecutive rows with equal ``value_col`` into one row per run (gaps and islands).

    Runs are computed per group of non-null ``keys``. Returns the keys, ``value_col`` and the
    ``order`` columns of the run's first row; a 1-based ``run_number``; ``run_rows``; and the structs
    ``previous`` and ``following``, which hold ``value_col`` and the ``order`` columns of the
    adjacent runs' first rows and are null at group boundaries.

    Rows are range-partitioned by keys and order, so a skewed group is spread over many tasks.
    """
    # Range partitioning needs a sampling pass; checkpoint first to avoid recomputing the input.
    projected = checkpoint_table(df.select(*keys, *order, value_col))
    partitioned = projected.repartitionByRange(*keys, *order)
    chunks = checkpoint(partitioned.withColumn("_chunk", F.spark_partition_id()))
    numbered = _with_chunked_lag_lead(chunks, keys, order, F.struct(value_col))
    run_starts = numbered.filter(
        ~F.col("previous").eqNullSafe(F.struct(value_col))
    ).select(
        *chunks.columns,
        F.col("_position").alias("_start"),
        (F.col("_size") + 1).alias("_end"),
    )
    runs = _with_chunked_lag_lead(
        checkpoint(run_starts), keys, order, F.struct(value_col, *order, "_start")
    )
    return runs.select(
        *keys,
        value_col,
        *order,
        F.col("_position").alias("run_number"),
        (F.coalesce("following._start", "_end") - F.col("_start")).alias("run_rows"),
        F.col("previous").dropFields("_start").alias("previous"),
        F.col("following").dropFields("_start").alias("following"),
    )


def _with_chunked_lag_lead(
    chunks: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add each group's row number, size, lag and lead using per-chunk windows.

    Offsets and values that cross chunk boundaries come from one summary row per group and chunk.
    """
    sort_key = F.struct(*order)
    group_window = Window.partitionBy(*keys).orderBy("_chunk")
    boundaries = (
        chunks.groupBy(*keys, "_chunk")
        .agg(
            F.count("*").alias("_rows"),
            F.min_by(value, sort_key).alias("_first"),
            F.max_by(value, sort_key).alias("_last"),
        )
        .select(
            *keys,
            "_chunk",
            (F.sum("_rows").over(group_window) - F.col("_rows")).alias("_rows_before"),
            F.sum("_rows").over(Window.partitionBy(*keys)).alias("_size"),
            F.lag("_last").over(group_window).alias("_before"),
            F.lead("_first").over(group_window).alias("_after"),
        )
    )
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    return chunks.join(boundaries, [*keys, "_chunk"]).select(
        *chunks.columns,
        "_size",
        (F.col("_rows_before") + F.row_number().over(chunk_window)).alias("_position"),
        F.coalesce(F.lag(value).over(chunk_window), "_before").alias("previous"),
        F.coalesce(F.lead(value).over(chunk_window), "_after").alias("following"),
    )
