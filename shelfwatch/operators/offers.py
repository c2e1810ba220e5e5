"""Current and historical prices and stock availability per product and channel."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import seconds_between, utc_literal
from shelfwatch.functions.text import quoted_price, stock_state
from shelfwatch.operators.joins import join_aggregate
from shelfwatch.operators.ordering import last_per_key, with_row_number, collapse_runs
from shelfwatch.operators.products import product_mentions
from shelfwatch.operators.staging import filter_dated
from shelfwatch.session import checkpoint_table
from shelfwatch.vocabulary import PRODUCTS

OFFER_KEY = ("product", "channel_name")
POSTING_ORDER = ("message_date", "message_id")


def extract_price_quotes(
    df: DataFrame, products: Sequence[str] = PRODUCTS, text_col: str = "message_text"
) -> DataFrame:
    """Return product mentions that quote a ``price``, applied to every product in the text."""
    with_price = df.withColumn("price", quoted_price(F.col(text_col)))
    return product_mentions(with_price, products, text_col, having="price")


def _with_stock_state(staged: DataFrame) -> DataFrame:
    return staged.withColumn("state", stock_state(F.col("message_text")))


def product_prices(staged: DataFrame, products: Sequence[str] = PRODUCTS) -> DataFrame:
    """Return the quote count and the min, average and max price per product and channel."""
    return (
        extract_price_quotes(staged, products)
        .groupBy(*OFFER_KEY)
        .agg(
            F.count("*").alias("quotes"),
            F.min("price").alias("min_price"),
            F.avg("price").alias("avg_price"),
            F.max("price").alias("max_price"),
        )
    )


def product_availability(
    staged: DataFrame, products: Sequence[str] = PRODUCTS
) -> DataFrame:
    """Count total, in-stock and out-of-stock mentions per product and channel."""
    return (
        product_mentions(_with_stock_state(staged), products)
        .groupBy(*OFFER_KEY)
        .agg(
            F.count("*").alias("mentions"),
            F.count_if(F.col("state") == "in").alias("in_stock"),
            F.count_if(F.col("state") == "out").alias("out_of_stock"),
        )
    )


def current_offers(
    staged: DataFrame, as_of: datetime, products: Sequence[str] = PRODUCTS
) -> DataFrame:
    """Return the latest price per product and channel, with the cross-channel rank and median.

    There are few products but an unbounded number of channels, so rank and median are derived from
    a global row number ordered by product and price instead of a window partitioned by product.
    """
    quotes = extract_price_quotes(
        staged.filter(F.col("message_date") <= utc_literal(as_of)), products
    )
    quotes = quotes.select(*OFFER_KEY, *POSTING_ORDER, "price")
    latest_quotes = last_per_key(quotes, OFFER_KEY, POSTING_ORDER)
    offers = with_row_number(
        latest_quotes, ["product", "price", "channel_name"], "_number"
    )
    row_bounds = offers.groupBy("product").agg(
        F.min("_number").alias("_first"), F.max("_number").alias("_last")
    )
    is_median_row = F.abs(2 * F.col("_number") - F.col("_first") - F.col("_last")) <= 1
    medians = (
        offers.join(_broadcast_product_summary(row_bounds), "product")
        .filter(is_median_row)
        .groupBy("product", "_first")
        .agg(F.avg("price").alias("median_price"))
    )
    ties = offers.groupBy("product", "price").agg(
        F.min("_number").alias("_first_equal")
    )
    return (
        join_aggregate(offers, ties, ["product", "price"])
        .join(_broadcast_product_summary(medians), "product")
        .select(
            *OFFER_KEY,
            "message_id",
            F.col("message_date").alias("quoted_at"),
            "price",
            "median_price",
            (F.col("_first_equal") - F.col("_first") + 1).alias("price_rank"),
        )
    )


def _broadcast_product_summary(summary: DataFrame) -> DataFrame:
    """Broadcast a summary that has at most one row per entry of the caller's product list."""
    return F.broadcast(summary)


def price_outliers(
    staged: DataFrame, products: Sequence[str] = PRODUCTS, factor: float = 4.0
) -> DataFrame:
    """Return quotes more than ``factor`` times above or below the product's ``usual_price``.

    Outliers suggest typos, a delivery fee parsed as the price, or suspect goods. ``usual_price``
    is the geometric mean of the product's positive quotes, which is robust to a few outliers.
    """
    quotes = extract_price_quotes(staged, products).select(
        *OFFER_KEY, "message_id", "price"
    )
    quotes = checkpoint_table(quotes).filter(F.col("price") > 0)
    baselines = quotes.groupBy("product").agg(
        F.exp(F.avg(F.log("price"))).alias("usual_price")
    )
    return (
        quotes.join(_broadcast_product_summary(baselines), "product")
        .withColumn("ratio", F.col("price") / F.col("usual_price"))
        .filter(~F.col("ratio").between(1 / factor, factor))
    )


def price_history(staged: DataFrame, products: Sequence[str] = PRODUCTS) -> DataFrame:
    """Return price validity periods per product and channel. The latest has a null ``valid_to``."""
    return collapse_runs(
        extract_price_quotes(filter_dated(staged), products),
        OFFER_KEY,
        POSTING_ORDER,
        "price",
    ).select(
        *OFFER_KEY,
        F.col("run_number").alias("period_number"),
        "price",
        F.col("previous.price").alias("previous_price"),
        F.col("message_date").alias("valid_from"),
        F.col("following.message_date").alias("valid_to"),
        F.col("run_rows").alias("quotes"),
    )


def stock_out_spells(
    staged: DataFrame, products: Sequence[str] = PRODUCTS
) -> DataFrame:
    """Return each out-of-stock period per product and channel, with its restock time if any."""
    notices = product_mentions(
        _with_stock_state(filter_dated(staged)), products, having="state"
    )
    out_since = F.col("message_date")
    restocked_at = F.col("following.message_date")
    return (
        collapse_runs(notices, OFFER_KEY, POSTING_ORDER, "state")
        .filter(F.col("state") == "out")
        .select(
            *OFFER_KEY,
            F.col("message_id").alias("first_message_id"),
            out_since.alias("out_since"),
            restocked_at.alias("back_at"),
            F.floor(seconds_between(out_since, restocked_at))
            .cast("bigint")
            .alias("seconds_out"),
            F.col("run_rows").alias("notices"),
        )
    )
