"""Channel network analysis based on mentions and duplicate ads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import seconds_between
from shelfwatch.functions.text import ascii_lower, extract_mentioned_handles
from shelfwatch.operators.graphs import connected_components, page_rank
from shelfwatch.operators.joins import join_aggregate, with_keys
from shelfwatch.operators.ordering import first_per_key
from shelfwatch.operators.staging import filter_dated
from shelfwatch.session import checkpoint_table

# Shorter texts, such as greetings, match by chance and do not imply that channels are related.
MIN_AD_LENGTH = 100


def _filter_named_channels(raw_messages: DataFrame) -> DataFrame:
    return raw_messages.withColumn("channel_name", F.trim("channel_name")).filter(
        F.col("channel_name") != ""
    )


def _hash_ads(raw_messages: DataFrame, min_length: int) -> DataFrame:
    """Keep long messages and add their full text's SHA-256 as ``ad``, to avoid shuffling text."""
    long_messages = _filter_named_channels(raw_messages).filter(
        F.length("message_text") >= min_length
    )
    return long_messages.withColumn("ad", F.unhex(F.sha2("message_text", 256)))


def channel_influence(
    raw_messages: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each channel's PageRank in the ``@name`` mention graph, with names lowercased.

    Edges are deduplicated. Self-mentions and mentions of unknown channels are ignored.
    """
    messages = _filter_named_channels(raw_messages).withColumn(
        "source", ascii_lower(F.col("channel_name"))
    )
    nodes = messages.select(F.col("source").alias("node")).distinct()
    mentions = (
        messages.withColumn(
            "handle", F.explode(extract_mentioned_handles(F.col("message_text")))
        )
        .select("source", ascii_lower(F.col("handle")).alias("target"))
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )
    edges = with_keys(mentions, nodes.toDF("target"))
    return page_rank(nodes, edges, iterations, damping).select(
        F.col("node").alias("channel_name"),
        F.col("in_degree").alias("mentioned_by"),
        F.col("out_degree").alias("mentions"),
        "score",
    )


def reseller_networks(
    raw_messages: DataFrame, min_length: int = MIN_AD_LENGTH
) -> DataFrame:
    """Group channels into connected components, linking those that posted an identical ad.

    Each network is identified by its minimum channel name. Channels that share an ad are linked
    only to the one with the minimum name, which avoids generating all pairs.
    """
    ad_channels = checkpoint_table(
        _hash_ads(raw_messages, min_length).select("ad", "channel_name").distinct()
    )
    shared_ads = (
        ad_channels.groupBy("ad")
        .agg(F.min("channel_name").alias("least_poster"), F.count("*").alias("posters"))
        .filter(F.col("posters") > 1)
    )
    edges = join_aggregate(ad_channels, shared_ads, ["ad"], "inner").drop(
        "ad", "posters"
    )
    components = connected_components(edges).withColumnRenamed("node", "channel_name")
    channels = (
        _filter_named_channels(raw_messages)
        .groupBy("channel_name")
        .count()
        .join(components, "channel_name", "left")
        .withColumn("network", F.coalesce("component", "channel_name"))
    )
    network_totals = channels.groupBy("network").agg(
        F.count("*").alias("network_channels"), F.sum("count").alias("network_messages")
    )
    return join_aggregate(channels, network_totals, ["network"]).select(
        "channel_name", "network", "network_channels", "network_messages"
    )


def ad_origins(raw_messages: DataFrame, min_length: int = MIN_AD_LENGTH) -> DataFrame:
    """Compute the copied ad count and mean delay for each ``origin`` and copying channel.

    An ad's origin is the channel that posted it first, with ties broken by minimum channel name.
    Undated messages are ignored.
    """
    first_posts = checkpoint_table(
        filter_dated(_hash_ads(raw_messages, min_length))
        .groupBy("ad", "channel_name")
        .agg(F.min("message_date").alias("posted_at"))
    )
    origins = first_per_key(first_posts, ["ad"], ["posted_at", "channel_name"])
    delay_seconds = seconds_between(F.col("originated_at"), F.col("posted_at")).cast(
        "double"
    )
    return (
        join_aggregate(
            first_posts, origins.toDF("ad", "origin", "originated_at"), ["ad"], "inner"
        )
        .filter(F.col("channel_name") != F.col("origin"))
        .groupBy("origin", "channel_name")
        .agg(
            F.count("*").alias("ads"),
            (F.avg(delay_seconds) / 3600).alias("avg_delay_hours"),
        )
    )
