"""Discover topics in message texts without a keyword list and track them by week.

Ads contain a few subject terms among greetings and sales boilerplate, which is too noisy for
standard topic models. Subject terms are therefore selected first, and a topic is a group of
co-occurring subject terms that also appears in messages without any other group. Terms and topics
stay in DataFrames regardless of their number.
"""

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.dates import week_start
from shelfwatch.functions.numbers import total
from shelfwatch.functions.text import extract_distinct_words
from shelfwatch.operators.graphs import connected_components
from shelfwatch.operators.joins import join_aggregate
from shelfwatch.operators.ordering import with_row_number, top_per_group
from shelfwatch.operators.staging import filter_dated
from shelfwatch.session import checkpoint_table, materialize_and_cleanup

MIN_MESSAGES = 5
# Standard deviations by which a subject term's chi-square across channels must exceed chance.
MIN_CHI_SQUARE = 5.0
# Terms whose occurrence in messages correlates at least this strongly are grouped together.
MIN_CORRELATION = 0.4
# Minimum size of a group used evenly across channels. Smaller ones are treated as shop notices.
MIN_SHARED_TERMS = 4
# Minimum share of a group's messages in which it is the only group, per filter pass. Sizes and
# brands rarely appear alone, so the first pass drops them, leaving their products standalone.
MIN_STANDALONE_SHARES = (0.02, 0.3)

LABEL_TERMS = 5
NO_TOPIC = "(no topic)"


def topic_trends(staged: DataFrame, min_share: float = 0.0) -> DataFrame:
    """Return each discovered topic's weekly ``posts``, ``channels`` and ``share`` of all posts.

    A term is eligible if it occurs in at least ``MIN_MESSAGES`` messages, regardless of corpus
    size; pass ``min_share``, a fraction of all messages, to exclude rare topics. Each dated,
    non-empty message is assigned to the one topic whose terms have the highest total IDF weight in
    it. Topic 0 holds the messages with no topic terms. ``top_terms`` labels a topic with its most
    frequent terms.
    """
    return materialize_and_cleanup(
        staged.sparkSession, "topics", partial(_compute_topic_trends, staged, min_share)
    )


def _compute_topic_trends(staged: DataFrame, min_share: float) -> DataFrame:
    text = F.col("message_text")
    messages = checkpoint_table(
        filter_dated(staged.filter(text != "")).select(
            F.monotonically_increasing_id().alias("post"),
            "channel_name",
            week_start(F.col("message_date")).alias("week_start"),
            extract_distinct_words(text).alias("terms"),
        )
    )
    uses = messages.select("post", "channel_name", F.explode("terms").alias("term"))
    channel_sizes = messages.groupBy("channel_name").agg(
        F.count("*").alias("channel_messages")
    )
    num_channels, num_messages = channel_sizes.agg(
        F.count("*"), total("channel_messages")
    ).first()

    frequent_terms = _find_frequent_terms(
        uses, channel_sizes, num_channels, num_messages, min_share
    )
    terms = _filter_topic_groups(
        uses,
        _cluster_terms(uses, _select_subject_terms(uses, frequent_terms), num_messages),
    )
    idf_weight = F.round(F.sum(F.log(num_messages / F.col("uses"))), 9).alias("weight")
    weights = uses.join(terms, "term").groupBy("post", "group").agg(idf_weight)
    assignments = weights.groupBy("post").agg(
        F.max(F.struct("weight", "group"))["group"].alias("group")
    )
    return (
        messages.join(assignments, "post", "left")
        .groupBy("group", "week_start")
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("channel_name").alias("channels"),
        )
        .join(_label_topics(terms), "group", "left")
        .select(
            F.coalesce("topic", F.lit(0)).cast("int").alias("topic"),
            F.coalesce("top_terms", F.lit(NO_TOPIC)).alias("top_terms"),
            "week_start",
            "posts",
            "channels",
            (
                F.col("posts") / F.sum("posts").over(Window.partitionBy("week_start"))
            ).alias("share"),
        )
    )


def _find_frequent_terms(
    uses: DataFrame,
    channel_sizes: DataFrame,
    channels: int,
    count: int,
    min_share: float,
) -> DataFrame:
    """Return each frequent ``term``, its ``uses``, and whether it is ``uneven`` by chi-square test."""
    weighted_squares = F.sum(F.pow("count", 2) / F.col("channel_messages"))
    chi_square = weighted_squares * count / F.sum("count") - F.sum("count")
    critical_value = channels + MIN_CHI_SQUARE * math.sqrt(2 * channels)
    return checkpoint_table(
        join_aggregate(
            uses.groupBy("channel_name", "term").count(),
            channel_sizes,
            ["channel_name"],
        )
        .groupBy("term")
        .agg(
            F.sum("count").alias("uses"), (chi_square > critical_value).alias("uneven")
        )
        .filter(F.col("uses") >= max(MIN_MESSAGES, min_share * count))
    )


def _select_subject_terms(uses: DataFrame, frequent_terms: DataFrame) -> DataFrame:
    """Select the frequent terms that may indicate a message's subject.

    Sales boilerplate is uniform across channels and never appears alone. A subject term is
    therefore either unevenly distributed across channels, or found mostly in messages that contain
    no unevenly distributed term.
    """
    has_uneven_term = F.max("uneven").over(Window.partitionBy("post"))
    return checkpoint_table(
        uses.join(frequent_terms, "term")
        .withColumn("in_offer", has_uneven_term)
        .groupBy(frequent_terms.columns)
        .agg(F.count_if("in_offer").alias("offers"))
        .filter(F.col("uneven") | (2 * F.col("offers") < F.col("uses")))
        .drop("offers")
    )


def _cluster_terms(uses: DataFrame, subject_terms: DataFrame, count: int) -> DataFrame:
    """Add each term's ``group``: the smallest term in its component of the correlation graph.

    To limit pair generation, posts with the same subject terms are aggregated, and terms that
    occur in the same posts are deduplicated. A pair is pruned if it would miss the correlation
    threshold even if the rarer term always co-occurred with the other.
    """

    def is_correlated(pair_count: Column, first: Column, second: Column) -> Column:
        p_ab, p_a, p_b = (
            n / max(count, 1) for n in (pair_count, first["uses"], second["uses"])
        )
        return p_ab - p_a * p_b >= MIN_CORRELATION * F.sqrt(
            p_a * (1 - p_a) * p_b * (1 - p_b)
        )

    def may_correlate(other: Column) -> Column:
        return is_correlated(F.least("a.uses", other["uses"]), F.col("a"), other)

    post_terms = F.sort_array(F.collect_list(F.struct("term", "uses"))).alias("held")
    subject_terms = _with_canonical_terms(uses, subject_terms)
    canonical_terms = subject_terms.filter(F.col("term") == F.col("stand_in"))
    term_sets = (
        uses.join(canonical_terms, "term")
        .groupBy("post")
        .agg(post_terms)
        .groupBy("held")
        .count()
    )
    pair_candidates = F.filter(F.slice("held", 1, F.col("place")), may_correlate)
    edges = (
        term_sets.select("*", F.posexplode("held").alias("place", "a"))
        .select("count", "a", F.explode(pair_candidates).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("together"))
        .filter(is_correlated(F.col("together"), F.col("a"), F.col("b")))
        .select("a.term", "b.term")
        .toDF("a", "b")
    )
    components = connected_components(edges).toDF("stand_in", "group")
    grouped_terms = join_aggregate(subject_terms, components, ["stand_in"])
    grouped_terms = grouped_terms.withColumn("group", F.coalesce("group", "stand_in"))
    return checkpoint_table(grouped_terms.drop("stand_in"))


def _with_canonical_terms(uses: DataFrame, subject_terms: DataFrame) -> DataFrame:
    """Add each term's canonical ``stand_in``: the smallest term found in exactly the same posts.

    Such terms correlate perfectly with each other and equally with any other term, so the thousands
    of words in a widely reposted catalogue need no pairwise comparison. Each set of posts is
    identified by a 128-bit fingerprint.
    """
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "post")) for seed in range(2))
    )
    hashed = (
        uses.join(subject_terms, "term")
        .groupBy(subject_terms.columns)
        .agg(fingerprint.alias("posts"))
    )
    hashed = checkpoint_table(hashed)
    canonical_terms = hashed.groupBy("posts").agg(F.min("term").alias("stand_in"))
    return checkpoint_table(
        join_aggregate(hashed, canonical_terms, ["posts"]).drop("posts")
    )


def _filter_topic_groups(uses: DataFrame, grouped_terms: DataFrame) -> DataFrame:
    """Drop the terms of groups that are short notices or rarely appear without other groups."""
    is_subject = F.max("uneven") | (F.count("*") >= MIN_SHARED_TERMS)
    subject_groups = (
        grouped_terms.groupBy("group")
        .agg(is_subject.alias("is_subject"))
        .filter("is_subject")
    )
    candidates = checkpoint_table(
        join_aggregate(grouped_terms, subject_groups, ["group"], "left_semi")
    )
    return reduce(
        partial(_filter_standalone_groups, uses), MIN_STANDALONE_SHARES, candidates
    )


def _filter_standalone_groups(
    uses: DataFrame, candidates: DataFrame, min_share: float
) -> DataFrame:
    standalone_groups = (
        uses.join(candidates, "term")
        .groupBy("post")
        .agg(F.collect_set("group").alias("groups"))
        .select(
            F.explode("groups").alias("group"),
            (F.size("groups") == 1).alias("is_alone"),
        )
        .groupBy("group")
        .agg((F.count_if("is_alone") / F.count("*")).alias("alone_share"))
        .filter(F.col("alone_share") >= min_share)
    )
    return checkpoint_table(
        join_aggregate(candidates, standalone_groups, ["group"], "left_semi")
    )


def _label_topics(terms: DataFrame) -> DataFrame:
    """Return each group's ``top_terms`` and ``topic`` number, ranked by its top term's frequency."""
    top_terms = top_per_group(
        terms, ["group"], [F.desc("uses"), F.asc("term")], LABEL_TERMS
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    labelled = top_terms.groupBy("group").agg(
        F.array_join(sorted_terms, " ").alias("top_terms"), F.max("uses").alias("uses")
    )
    return with_row_number(labelled, [F.desc("uses"), "group"], "topic")
