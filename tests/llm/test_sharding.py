import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import queries, sharding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    table,
)


def validate_and_group_shards(rows):
    """Group rows by shard, asserting Hilbert curve order and contiguous slots."""
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )
    shards = defaultdict(list)
    for row in sorted_rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions))).T
    index = sharding.hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert set(np.abs(np.diff(cells[:, index.argsort()])).sum(axis=0)) == {1}


def test_grid_is_partitioned_into_square_shards(spark, tmp_path):
    """Square shards let an equality filter on either dimension read only a quarter of them."""
    rows = [
        (32 * x + y, f"source{x:02}", y**3) for x, y in product(range(32), repeat=2)
    ]
    docs = table(spark, rows, doc_id=pa.int64(), source=pa.string(), size=pa.int64())
    sharding.write_shards(
        sharding.assign_shards(docs, ["source", "size"], 16), f"{tmp_path}/out"
    )
    written_df = spark.read.parquet(f"{tmp_path}/out")
    ranges = (
        sharding.build_shard_manifest(written_df, ["source", "size"])
        .drop("shard")
        .collect()
    )
    corners = product(range(0, 32, 8), repeat=2)
    assert sorted(map(tuple, ranges)) == [
        (64, f"source{x:02}", f"source{x + 7:02}", y**3, (y + 7) ** 3)
        for x, y in corners
    ]


def test_hot_key_is_distributed_evenly_across_shards(spark, as_on_a_cluster):
    docs = make_documents_with_ids(
        spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, "hot")] * 100]
    )
    docs = docs.selectExpr("*", "'x' AS shard", "1 AS _place", "string(null) AS lang")
    rows = sharding.assign_shards(docs, ["text", "lang"], 7).collect()
    assert (
        sorted(map(len, validate_and_group_shards(rows).values()))
        == [15] * 3 + [16] * 4
    )
    assert {row["_place"] for row in rows} == {1}


def test_balances_shards_by_bytes(spark, as_on_a_cluster):
    docs = make_documents(spark, [None, *("é" * length for length in range(300))])
    shards = validate_and_group_shards(
        sharding.assign_shards(docs, ["text"], 5, balance="bytes").collect()
    )
    sizes = [
        sum(2 * len(row.text or "") + 8 for row in rows) for rows in shards.values()
    ]
    assert len(sizes) == 5 and all(abs(size - np.mean(sizes)) <= 606 for size in sizes)


def test_empty_input_returns_no_rows(spark):
    assert (
        sharding.assign_shards(make_documents(spark, []), ["text"], 3).collect() == []
    )


def test_dataset_is_sharded_evenly(spark, dataset, given):
    rows = queries.shard_assignments(spark, dataset).collect()
    counts = {
        shard: len(shard_rows)
        for shard, shard_rows in validate_and_group_shards(rows).items()
    }
    assert (
        list(counts) == list(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    encoded_texts = {doc_id: doc["text"].encode() for doc_id, doc in given.items()}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in encoded_texts.items()
    ]
    assert sorted(row[:4] for row in rows) == expected


def test_shards_match_reference_implementation(spark):
    rng = np.random.default_rng(3)
    rows = [
        (n, f"s{rng.integers(9) * (n % 3)}", int(rng.integers(50))) for n in range(200)
    ]

    def quantize(row, dimension):
        num_below = sum(other[dimension] < row[dimension] for other in rows)
        num_equal = sum(other[dimension] == row[dimension] for other in rows)
        return (2 * num_below + num_equal) * 8 // (2 * len(rows))

    def sort_key(row):
        cells = np.array([[quantize(row, 1)], [quantize(row, 2)]])
        return sharding.hilbert_index(cells, 3)[0], row[1], row[2], row[0]

    docs = table(spark, rows, doc_id=pa.int64(), source=pa.string(), size=pa.int64())
    shards = validate_and_group_shards(
        sharding.assign_shards(docs, ["source", "size"], 7, bits=3).collect()
    )
    expected = [
        (rank * 7 // 200, row[0]) for rank, row in enumerate(sorted(rows, key=sort_key))
    ]
    assert [
        (shard, row.doc_id) for shard in shards for row in shards[shard]
    ] == expected


def test_oversized_document_is_not_split(spark):
    docs = make_documents(spark, ["a", "long " * 1_000_000, "b"])
    sharded_df = sharding.assign_shards(docs, ["doc_id"], 4, balance="bytes")
    actual = sharded_df.selectExpr("doc_id", "shard", "length(text)").collect()
    assert sorted(actual) == [(0, 0, 1), (1, 0, 5_000_000), (2, 3, 1)]
