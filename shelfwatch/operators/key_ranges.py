"""Range predicates that approximate a set of keys and can be pushed down to a scan.

A join reads every row before comparing keys. A few ranges covering the keys can instead be checked
against Parquet statistics, so row groups and pages outside those ranges are skipped.
"""

from functools import reduce
from heapq import nlargest
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

MAX_RANGES = 32

# Maximum number of buckets collected to the driver to choose ranges, regardless of the key count.
_MAX_BUCKETS = 2048
_BIT_SHIFTS_SQL = "sequence(60, 0, -4)"


def key_range_predicate(keys: DataFrame) -> Column:
    """Build a range predicate on the integer columns of ``keys`` that matches all keys and nulls."""
    conditions = [F.lit(True)]
    for field in keys.schema:
        if isinstance(field.dataType, IntegralType):
            ranges = compute_key_ranges(keys, field.name)
            clauses = [
                "IS NULL",
                *(f"BETWEEN {low}L AND {high}L" for low, high in ranges),
            ]
            conditions.append(
                F.expr(" OR ".join(f"`{field.name}` {clause}" for clause in clauses))
            )
    return reduce(and_, conditions)


def compute_key_ranges(
    keys: DataFrame, column: str, limit: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Return at most ``limit`` ascending ranges covering a column's values, split at large gaps.

    A single min/max range prunes poorly: one late-arriving message can make today's batch span the
    whole table. Instead, values are bucketed at several widths in one pass, and the buckets of the
    finest width collected in full are merged across their smallest gaps.
    """
    value, shift = F.col("value"), F.col("shift")
    buckets = (
        keys.select(F.col(column).cast("long").alias("value"))
        .filter(value.isNotNull())
        .withColumn("shift", F.explode(F.expr(_BIT_SHIFTS_SQL)))
        .groupBy(shift, F.call_function("shiftright", value, shift))
        .agg(F.min(value).alias("low"), F.max(value).alias("high"))
        .orderBy(shift.desc())
        .take(_MAX_BUCKETS)
    )
    if not buckets:
        return []
    truncated_shift = buckets[-1].shift if len(buckets) == _MAX_BUCKETS else None
    finest_shift = min(
        bucket.shift for bucket in buckets if bucket.shift != truncated_shift
    )
    lows, highs = zip(
        *sorted(
            (bucket.low, bucket.high)
            for bucket in buckets
            if bucket.shift == finest_shift
        )
    )
    splits = sorted(
        nlargest(limit - 1, range(1, len(lows)), lambda i: lows[i] - highs[i - 1])
    )
    return [
        (lows[start], highs[end - 1])
        for start, end in zip([0, *splits], [*splits, len(lows)])
    ]
