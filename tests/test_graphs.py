"""Test graph algorithms against brute-force results."""

import random

import numpy as np

from shelfwatch.operators.graphs import connected_components, page_rank
from tests.comparing import assert_rows


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((250, leaf) for leaf in range(200, 300)),
        (400, 400),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a INT, b INT")
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 300)
    ]
    assert_rows(components_df, expected)


def test_page_rank_matches_power_iteration(spark):
    num_nodes, iterations = 30, 7
    adjacency = np.random.default_rng(1).random((num_nodes, num_nodes)) < 0.08
    adjacency[:10, 0], adjacency[20:] = True, False
    np.fill_diagonal(adjacency, False)
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / num_nodes
    )
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = 0.15 / num_nodes + 0.85 * scores @ transition_matrix

    edges_df = spark.createDataFrame(
        np.argwhere(adjacency).tolist(), "source BIGINT, target BIGINT"
    )
    ranks_df = page_rank(spark.range(num_nodes).toDF("node"), edges_df, iterations)
    expected_columns = (
        adjacency.sum(axis=0).tolist(),
        adjacency.sum(axis=1).tolist(),
        scores.tolist(),
    )
    assert_rows(ranks_df, zip(range(num_nodes), *expected_columns))
