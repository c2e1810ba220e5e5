"""Iterative join-based graph algorithms. Each iteration is checkpointed to shared storage."""

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfwatch.functions.numbers import total
from shelfwatch.operators.joins import join_aggregate
from shelfwatch.session import checkpoint, checkpoint_table, materialize_and_cleanup


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``in_degree``, ``out_degree`` and PageRank ``score`` of each ``node``.

    ``edges`` must hold distinct (``source``, ``target``) pairs with both endpoints in ``nodes``.
    Dangling nodes (no outgoing edges) distribute their score over all nodes, so scores sum to 1.
    """
    compute = partial(_compute_page_rank, nodes, edges, iterations, damping)
    return materialize_and_cleanup(nodes.sparkSession, "ranks", compute)


def _compute_page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    edges = checkpoint_table(edges)
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("in_degree")
    )
    out_degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("out_degree")
    )
    degrees = (
        nodes.join(in_degrees, "node", "left")
        .join(out_degrees, "node", "left")
        .fillna(0)
    )
    degrees = checkpoint_table(degrees)
    num_nodes = max(degrees.count(), 1)
    source_degrees = degrees.select(F.col("node").alias("source"), "out_degree")
    # Cache the links partitioned and sorted by the join key to avoid a shuffle and sort per iteration.
    links = (
        edges.join(source_degrees, "source")
        .repartition("source")
        .sortWithinPartitions("source")
    )
    links.cache()

    # A node's score is a uniform base score plus the contributions from its incoming edges.
    base_score = 1 / num_nodes
    contributions = degrees.select(
        F.col("node").alias("source"), F.lit(0.0).alias("amount")
    ).limit(0)
    for _ in range(iterations):
        score = base_score + F.coalesce("amount", F.lit(0.0))
        observation = Observation()
        contributions = checkpoint(
            links.join(contributions, "source", "left")
            .groupBy(F.col("target").alias("source"))
            .agg((damping * F.sum(score / F.col("out_degree"))).alias("amount"))
            .observe(observation, total("amount").alias("amount"))
        )
        base_score = (1 - observation.get["amount"]) / num_nodes
    links.unpersist()
    scored = degrees.join(
        contributions.withColumnRenamed("source", "node"), "node", "left"
    )
    return scored.withColumn(
        "score", base_score + F.coalesce("amount", F.lit(0.0))
    ).drop("amount")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``'s minimum node.

    The minimum node itself has no row. Alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), which never add edges and need few
    iterations even for long chains. Runs until every component is a star.
    """
    endpoint_cols = edges.columns
    pairs = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    pairs = checkpoint_table(pairs.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(pairs):
        pairs = checkpoint_table(_small_star(checkpoint_table(_large_star(pairs))))
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _min_neighbours(pairs: DataFrame, node_col: str) -> DataFrame:
    return pairs.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_aggregate(pairs, _min_neighbours(pairs, "low"), ["low"])
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_aggregate(pairs, _min_neighbours(pairs, "high"), ["high"])
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = pairs.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
