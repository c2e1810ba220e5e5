import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import gray_index, queries, simhash
from shelfwatch.operators.graphs import connected_components
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    generate_text,
    table,
)


def make_clustered_fingerprints(count, seed):
    """Generate distinct fingerprints, most within a small Hamming distance of another."""
    rng, values = random.Random(seed), [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return np.unique(np.array(values, np.uint64))


def test_adjacent_gray_codes_differ_by_one_bit():
    ordered = gray_index.GrayIndex(np.arange(256, dtype=np.uint64)).members
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_index_finds_each_near_duplicate_pair_once(monkeypatch, max_distance):
    monkeypatch.setattr(gray_index, "FRONTIER", 500)
    index = gray_index.GrayIndex(make_clustered_fingerprints(700, max_distance))
    is_near = np.bitwise_count(index.members[:, None] ^ index.members) <= max_distance
    actual_pairs = sorted(
        pair for endpoints in index.links(max_distance) for pair in zip(*endpoints)
    )
    assert actual_pairs == list(zip(*np.nonzero(np.tril(is_near, -1))))
    assert list(index.groups(max_distance)) == brute_force.components(
        index.members, max_distance
    )


def test_splitting_oversized_shards_preserves_connected_components(spark):
    values = make_clustered_fingerprints(600, 9)
    signed_values = values.view(np.int64).tolist()
    fingerprints_df = table(spark, zip(signed_values), fingerprint=pa.int64())
    roots = dict(
        connected_components(
            simhash.build_fingerprint_edges(fingerprints_df, 3, 40)
        ).collect()
    )
    first_index_by_root = {}
    labels = [
        first_index_by_root.setdefault(roots.get(value, value), i)
        for i, value in enumerate(signed_values)
    ]
    assert labels == brute_force.components(values)


def test_edge_case_texts_match_brute_force(spark, as_on_a_cluster):
    long_text = generate_text(60_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE\x0btwo",
        "É",
        "é",
        "a b c d",
        long_text,
        f"{long_text} edited",
    ]
    docs_df = make_documents(spark, texts).withColumn("fingerprint", F.lit("x"))
    rows = sorted(simhash.near_duplicate_groups(docs_df).collect())
    expected = list(map(brute_force.simhash, texts))
    assert [row.fingerprint % 2**64 for row in rows] == expected
    assert [row.component_id for row in rows] == brute_force.components(expected)
    assert rows[-1].component_id == len(texts) - 2


def test_deduplication_keeps_one_row_per_group(spark, as_on_a_cluster):
    a, b, c, d = (generate_text(2000, seed) for seed in range(4))
    rows = [
        (5, a),
        (3, f"{a} more"),
        (None, a),
        (7, b),
        (7, b),
        (7, c),
        (None, d),
        (9, None),
    ]
    docs_df = make_documents_with_ids(spark, [*rows, (10, "")]).withColumn(
        "_key", F.lit(1)
    )
    deduplicated_rows = simhash.drop_near_duplicates(docs_df).collect()
    expected = [(3, f"{a} more", 1), (7, b, 1), (7, c, 1), (None, d, 1), (9, None, 1)]
    assert sorted(map(tuple, deduplicated_rows), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, dataset, given):
    doc_ids = list(given)
    hashes = [brute_force.simhash(doc["text"]) for doc in given.values()]
    expected = [
        (doc_id, f"{fingerprint:016x}", doc_ids[root_index])
        for doc_id, fingerprint, root_index in zip(
            doc_ids, hashes, brute_force.components(hashes)
        )
    ]
    assert (
        sorted(map(tuple, queries.near_duplicates(spark, dataset).collect()))
        == expected
    )
