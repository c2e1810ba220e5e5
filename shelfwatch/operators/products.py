"""Product mention extraction, counts, rankings and trends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.dates import to_calendar_date, week_start
from shelfwatch.functions.numbers import rounded_mean, rounded_ratio, total
from shelfwatch.functions.text import fold_case, sql_text
from shelfwatch.operators.arguments import require_between
from shelfwatch.operators.reports import filter_by_channel
from shelfwatch.operators.staging import filter_dated
from shelfwatch.vocabulary import LOAD_KEYWORDS, PRODUCTS

MAX_TOP_PRODUCTS = 50

MENTION_KEY = ("product", "channel_name", "post_day")
_MENTION_MEASURES = (
    "mentions",
    "with_views",
    "total_views",
    "with_forwards",
    "total_forwards",
)


def product_mentions(
    df: DataFrame,
    products: Sequence[str] = PRODUCTS,
    text_col: str = "message_text",
    having: str | None = None,
) -> DataFrame:
    """Explode each row into one row per product found in its text, ignoring ASCII case.

    Adds ``product`` and ``list_place``, its 1-based index in ``products``. Matching is by
    substring, so 'multivitamin' also matches Vitamin. The text is case-folded only once,
    regardless of the number of products.

    Rows where the ``having`` column is null are skipped. A filter would give the same result, but
    predicate pushdown would make Spark evaluate a computed column twice.
    """
    if not products or len(set(products)) != len(products):
        raise ValueError("products must be a non-empty list without repeats")
    folded_text, terms = fold_case(F.col(text_col), products)
    match_exprs = (
        f"if(contains(_folded, {sql_text(term)}), {n}, 0)"
        for n, term in enumerate(terms, 1)
    )
    matched_indices = F.expr(f"array_remove(array({', '.join(match_exprs)}), 0)")
    if having:
        matched_indices = F.when(F.col(having).isNotNull(), matched_indices)
    product_expr = f"elt(list_place, {', '.join(map(sql_text, products))})"
    return (
        df.withColumn("_folded", folded_text)
        .select(*df.columns, F.explode(matched_indices).alias("list_place"))
        .select(*df.columns, F.expr(product_expr).alias("product"), "list_place")
    )


def _count_mentions(mentions: DataFrame, *keys: str) -> DataFrame:
    return mentions.groupBy(*keys, "product", "list_place").agg(
        F.count("*").alias("mentions"),
        rounded_mean(F.col("views")).alias("avg_views"),
        rounded_mean(F.col("forwards")).alias("avg_forwards"),
    )


def _rank_products(counts: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Rank products within each group. A window partition has at most one row per product."""
    require_between("limit", limit, 1, MAX_TOP_PRODUCTS)
    if not keys:
        # The aggregate is small, so rank it in a single partition to avoid another shuffle.
        counts = counts.coalesce(1)
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("mentions"), "list_place")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.select(
        *keys,
        "product",
        F.row_number().over(rank_window).alias("place"),
        "mentions",
        "avg_views",
        "avg_forwards",
        F.count("*").over(group_window).cast("int").alias("total_products_mentioned"),
    ).filter(F.col("place") <= limit)


def top_products(
    raw: DataFrame,
    limit: int = 10,
    channel: str | None = None,
    products: Sequence[str] = PRODUCTS,
) -> DataFrame:
    """Return the most mentioned products with average views and forwards; ties keep list order."""
    mentions = product_mentions(filter_by_channel(raw, channel), products)
    return _rank_products(_count_mentions(mentions), [], limit).orderBy("place")


def top_products_by_channel(
    raw: DataFrame, limit: int = 10, products: Sequence[str] = PRODUCTS
) -> DataFrame:
    """Compute :func:`top_products` for every channel at once."""
    counts = _count_mentions(product_mentions(raw, products), "channel_name")
    return _rank_products(counts, ["channel_name"], limit).drop("avg_forwards")


def mention_sums(
    raw: DataFrame, products: Sequence[str] = PRODUCTS, weight: Column | int = 1
) -> DataFrame:
    """Sum mentions, views and forwards per product, channel and ``post_day``.

    ``with_views`` and ``with_forwards`` count the mentions with non-null values, so exact averages
    can be derived for any rollup. Each message is multiplied by ``weight``; -1 retracts it.
    """
    multiplier = F.lit(weight).cast("long")
    measures = {"mentions": multiplier}
    for metric in ("views", "forwards"):
        measures[f"with_{metric}"] = F.when(F.isnotnull(metric), multiplier)
        measures[f"total_{metric}"] = multiplier * F.col(metric)
    post_day = to_calendar_date(F.col("message_date"))
    mentions = product_mentions(raw, products).withColumns(
        {"post_day": post_day, **measures}
    )
    return _sum_mention_measures(mentions)


def merge_mention_sums(partial_sums: DataFrame) -> DataFrame:
    """Merge partial results of :func:`mention_sums`, dropping keys with no mentions left."""
    return _sum_mention_measures(partial_sums).filter(F.col("mentions") > 0)


def _sum_mention_measures(df: DataFrame) -> DataFrame:
    return df.groupBy(*MENTION_KEY).agg(
        *(total(name).alias(name) for name in _MENTION_MEASURES)
    )


def top_products_from_sums(
    sums: DataFrame,
    limit: int = 10,
    channel: str | None = None,
    products: Sequence[str] = PRODUCTS,
) -> DataFrame:
    """Compute :func:`top_products` from :func:`mention_sums` output for the same products."""

    def avg_from_sums(metric: str) -> Column:
        ratio = rounded_ratio(F.sum(f"total_{metric}"), F.sum(f"with_{metric}"))
        return F.coalesce(ratio, F.lit(0.0)).alias(f"avg_{metric}")

    product_index = F.array_position(F.lit(list(products)), F.col("product"))
    counts = (
        filter_by_channel(sums, channel)
        .groupBy("product")
        .agg(
            F.sum("mentions").alias("mentions"),
            avg_from_sums("views"),
            avg_from_sums("forwards"),
        )
        .withColumn("list_place", product_index)
    )
    return _rank_products(counts, [], limit).orderBy("place")


def keyword_mentions(
    raw: DataFrame, keywords: Sequence[str] = LOAD_KEYWORDS
) -> DataFrame:
    """Count the messages mentioning each keyword, in list order. Unmatched keywords are omitted."""
    return (
        product_mentions(raw, keywords)
        .groupBy(F.col("product").alias("keyword"), "list_place")
        .agg(F.count("*").alias("mentions"))
        .orderBy("list_place")
    )


def product_weekly_trends(
    staged: DataFrame, products: Sequence[str] = PRODUCTS, baseline_weeks: int = 4
) -> DataFrame:
    """Compare each product's weekly mentions with a rolling baseline over the full date range.

    ``baseline`` is the average of up to ``baseline_weeks`` preceding weeks, and ``lift`` is the
    ratio of the week's mentions to that baseline.
    """
    message_date = F.col("message_date")
    weeks = F.sequence(
        week_start(F.min(message_date)),
        week_start(F.max(message_date)),
        F.expr("INTERVAL 7 DAYS"),
    )
    product_weeks = (
        staged.agg(weeks.alias("weeks"))
        .select(F.explode("weeks").alias("week_start"))
        .withColumn("product", F.explode(F.lit(list(products))))
    )
    weekly_counts = (
        product_mentions(filter_dated(staged), products)
        .groupBy("product", week_start(message_date).alias("week_start"))
        .agg(
            F.count("*").alias("mentions"),
            F.count_distinct("channel_name").alias("channels"),
        )
    )
    baseline_window = (
        Window.partitionBy("product")
        .orderBy("week_start")
        .rowsBetween(-baseline_weeks, -1)
    )
    return (
        product_weeks.join(weekly_counts, ["product", "week_start"], "left")
        .fillna(0, ["mentions", "channels"])
        .withColumn("baseline", F.avg("mentions").over(baseline_window))
        .withColumn("lift", F.try_divide("mentions", "baseline"))
    )
