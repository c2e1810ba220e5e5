"""Queries for prices, stock availability, trends and channel networks."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import networks, offers, products, profiles, trends
from shelfwatch.queries import warehouse
from shelfwatch.queries.defaults import (
    RUN_TIME,
    TODAY,
    raw_messages,
    read_staged_messages,
)
from shelfwatch.sources.dataset import read_table


def product_prices(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the quoted price range per product and channel."""
    return offers.product_prices(read_staged_messages(spark, dataset))


def product_availability(spark: SparkSession, dataset: str) -> DataFrame:
    """Count in-stock and out-of-stock mentions per product and channel."""
    return offers.product_availability(read_staged_messages(spark, dataset))


def current_offers(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each channel's latest price per product, ranked across channels."""
    return offers.current_offers(read_staged_messages(spark, dataset), RUN_TIME)


def price_outliers(spark: SparkSession, dataset: str) -> DataFrame:
    """Return price quotes that are outliers for their product."""
    return offers.price_outliers(read_staged_messages(spark, dataset))


def price_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the validity interval of each price, per product and channel."""
    return offers.price_history(read_staged_messages(spark, dataset))


def stock_out_spells(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the start and duration of each out-of-stock period, per product and channel."""
    return offers.stock_out_spells(read_staged_messages(spark, dataset))


def product_weekly_trends(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare each product's weekly mentions with the preceding four weeks."""
    return products.product_weekly_trends(read_staged_messages(spark, dataset))


def weekly_trends(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute post counts and average views per week and content category."""
    facts_df = warehouse.fct_messages(spark, dataset)
    dates_df = warehouse.dim_dates(spark, dataset)
    return trends.weekly_trends(facts_df, dates_df)


def engagement_cube(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate volume and engagement by channel type, month and content category, with all subtotals."""
    return trends.engagement_cube(
        warehouse.fct_messages(spark, dataset),
        warehouse.dim_channels(spark, dataset),
        warehouse.dim_dates(spark, dataset),
    )


def channel_rolling_activity(spark: SparkSession, dataset: str) -> DataFrame:
    """Return a gap-filled daily series per channel, with rolling 7-day totals and days inactive."""
    return trends.channel_rolling_activity(read_staged_messages(spark, dataset), TODAY)


def view_growth(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each post's view growth between its first and last fetch."""
    return trends.view_growth(read_table(spark, dataset, "source_posts"))


def approx_view_percentiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute approximate view count percentiles per channel type and month."""
    return profiles.approx_view_percentiles(raw_messages(spark, dataset))


def approx_collection_coverage(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate distinct counts of posts and channels fetched per day and trailing week."""
    return profiles.approx_collection_coverage(
        read_table(spark, dataset, "source_posts")
    )


def frequent_terms(spark: SparkSession, dataset: str) -> DataFrame:
    """Return terms with a document frequency of at least 1%."""
    return profiles.frequent_terms(raw_messages(spark, dataset))


def channel_influence(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each channel's PageRank over the mention graph."""
    return networks.channel_influence(raw_messages(spark, dataset))


def reseller_networks(spark: SparkSession, dataset: str) -> DataFrame:
    """Find clusters of channels that repost each other's ads."""
    return networks.reseller_networks(raw_messages(spark, dataset))


def ad_origins(spark: SparkSession, dataset: str) -> DataFrame:
    """Return ad repost counts and lag for each pair of origin and reposting channels."""
    return networks.ad_origins(raw_messages(spark, dataset))
