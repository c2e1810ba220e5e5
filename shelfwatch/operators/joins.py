"""Joins that tolerate skewed keys.

None forces a broadcast: Spark broadcasts a side only after measuring it below the session's
broadcast threshold, and otherwise shuffles both sides and splits the skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
SALTS_PER_TASK = 16


def _enable_skew_join(agg_df: DataFrame) -> DataFrame:
    """Force a shuffle between an aggregate and a join so that skew join optimization applies.

    Adaptive execution only splits a skewed join if both sides come directly from shuffles. An
    aggregate on the join key would reuse its partitioning, leaving the hot key in a single task.
    """
    return agg_df.hint("rebalance")


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to an aggregate that has one row per key."""
    return rows.join(_enable_skew_join(agg_df), list(keys), how)


def join_salted(
    rows: DataFrame, agg_df: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Left join like :func:`join_aggregate`, salting on ``by`` to spread each key across tasks.

    Adaptive execution splits partitions by byte size, so use this for narrow rows with expensive
    downstream processing. Each ``agg_df`` row is replicated only for the salts present for its key,
    so ``rows`` is read twice and should be materialized.
    """
    num_salts = SALTS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(num_salts)))
    replicated = join_aggregate(
        salted.select(*keys, "_salt").distinct(), agg_df, keys, "inner"
    )
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys``, which must be distinct."""
    renamed_keys = keys.toDF(*(f"_key_{name}" for name in keys.columns))
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in keys.columns
    ]
    return rows.join(renamed_keys, join_conditions, how)


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows that match a row of ``keys`` on all its columns (null-safe semi join)."""
    return filter_by_keys(rows, _enable_skew_join(keys.distinct()), "left_semi")


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows that match a row of ``keys`` on all its columns (null-safe anti join)."""
    return filter_by_keys(rows, _enable_skew_join(keys.distinct()), "left_anti")
