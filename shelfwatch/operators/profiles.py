"""Data profiling for large columns: quantiles, distinct counts and frequent terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import to_calendar_date, format_year_month
from shelfwatch.functions.text import ascii_lower, extract_distinct_terms
from shelfwatch.operators.collection import POST_KEY_COLUMNS
from shelfwatch.operators.staging import (
    channel_type,
    filter_dated,
    filter_valid_messages,
)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# HyperLogLog sketches use 2**15 registers, for a standard error of about 0.6%.
SKETCH_BITS = 15


def approx_view_percentiles(raw: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of views per channel type and month.

    Null and negative views are excluded. Only sketches are shuffled, not individual values.
    """
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "views", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        filter_dated(filter_valid_messages(raw))
        .filter(F.col("views") >= 0)
        .groupBy(
            channel_type().alias("channel_type"),
            format_year_month(F.col("message_date")).alias("post_month"),
        )
        .agg(
            F.count("*").alias("messages"),
            *(
                quantiles[index].alias(f"p{p}_views")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def approx_collection_coverage(fetches: DataFrame) -> DataFrame:
    """Estimate the distinct posts and channels fetched per day and per trailing 7-day window.

    The input is scanned once to build daily HyperLogLog sketches, which are unioned per window.
    """
    daily_sketches = fetches.groupBy(
        to_calendar_date(F.col("fetched_at")).alias("day")
    ).agg(
        F.count("*").alias("fetches"),
        F.hll_sketch_agg(F.xxhash64(*POST_KEY_COLUMNS), SKETCH_BITS).alias("posts"),
        F.hll_sketch_agg(F.xxhash64("channel_name"), SKETCH_BITS).alias("channels"),
    )
    window_end_days = F.posexplode(F.sequence("day", F.date_add("day", 6)))
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.select("*", window_end_days.alias("days_later", "fetch_day"))
        .groupBy("fetch_day")
        .agg(
            F.sum(F.when(is_same_day, F.col("fetches"))).alias("fetches"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("posts"))).alias("posts"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("channels"))).alias(
                "channels"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("posts")).alias("posts_7d"),
            F.hll_sketch_estimate(F.hll_union_agg("channels")).alias("channels_7d"),
        )
        .filter(F.col("fetches").isNotNull())
    )


def frequent_terms(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return terms of four or more letters found in at least ``min_share`` of non-empty messages.

    Counts are exact. Map-side partial aggregation keeps common terms from becoming hot keys.
    """
    messages = raw.filter(F.col("message_text") != "")
    distinct_terms = extract_distinct_terms(ascii_lower(F.col("message_text")))
    terms = messages.select(F.explode(distinct_terms).alias("term"))
    share = F.try_divide("messages", messages.agg(F.count("*")).scalar())
    return (
        terms.groupBy("term")
        .agg(F.count("*").alias("messages"))
        .filter(share >= min_share)
    )
