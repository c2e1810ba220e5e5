import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwatch.llm import fingerprints
from shelfwatch.llm.fingerprints import NUM_LANES, fingerprint
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    generate_text,
    table,
)

A, B, C = (generate_text(30, seed) for seed in range(3))


def compute_fingerprints(spark, texts):
    docs = make_documents(spark, texts).withColumn("fingerprint", F.lit("x"))
    return column(fingerprints.fingerprint_documents(docs), "fingerprint")


def test_ignores_paragraph_order_and_counts_duplicates(spark):
    texts = [
        f"{A}\n{B}",
        f"{B}\n\n{A}\n",
        f"{A}\n{B}\n{A}",
        f"{A}\n{B}.",
        f"{A} {B}",
        A,
        B,
    ]
    original, swapped, *others = compute_fingerprints(spark, texts)
    assert original == swapped == [a + b for a, b in zip(*others[-2:])]
    assert len({tuple(original), *map(tuple, others)}) == 6


def test_ignores_paragraph_order_with_lf_or_crlf(spark):
    first, *others = compute_fingerprints(
        spark, [f"{A}\r\n{B}", f"{B}\r\n\r\n{A}", f"{A}\n{B}"]
    )
    assert others == [first, first]


def test_handles_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "x", "\n".join(["x"] * 70_000)]
    null, empty, *_, original, duplicate, single, repeated = compute_fingerprints(
        spark, texts
    )
    assert null == empty == [0] * NUM_LANES and original == duplicate != null
    assert repeated == [70_000 * lane for lane in single]
    assert compute_fingerprints(spark, []) == []


def test_updates_incrementally_from_changed_paragraphs(spark):
    after_delete = fingerprints.delete_paragraphs(
        fingerprint(F.lit(f"{A}\n{B}\n{B}")), F.lit(B)
    )
    after_insert = fingerprints.insert_paragraphs(after_delete, F.lit(C))
    int32_max_lanes = F.array_repeat(F.lit(2**31 - 1), NUM_LANES)
    overflowed = fingerprints.insert_paragraphs(int32_max_lanes, F.lit(A))
    result_df = spark.range(1).select(
        after_insert == fingerprint(F.lit(f"{C}\n{A}\n{B}")),
        F.array_min(overflowed) < 0,
        fingerprints.delete_paragraphs(overflowed, F.lit(A)) == int32_max_lanes,
        fingerprints.to_hex(F.lit([-1, 10])),
    )
    assert tuple(result_df.first()) == (True, True, True, "ffffffff0000000a")


@pytest.mark.parametrize("texts", [[], [A, None, f"{B}\n{C}", A]])
def test_combined_fingerprint_matches_concatenated_text(spark, texts):
    fingerprints_df = fingerprints.fingerprint_documents(make_documents(spark, texts))
    expected = compute_fingerprints(spark, ["\n".join(filter(None, texts))])
    assert list(fingerprints.combine_fingerprints(fingerprints_df).first()) == expected


def test_similarity_approximates_paragraph_overlap(spark):
    lines = [generate_text(30, seed) for seed in range(20)]
    pairs = [
        ("\n".join(lines[:10]), "\n".join(lines[offset : offset + 10]))
        for offset in range(11)
    ]
    rows = [
        (doc_id, *pair) for doc_id, pair in enumerate([*pairs, (None, ""), (None, A)])
    ]
    pairs_df = table(
        spark, rows, doc_id=pa.int64(), left=pa.string(), right=pa.string()
    )
    similarity = fingerprints.estimate_similarity(
        fingerprint("left"), fingerprint("right")
    )
    *actual, both_empty, one_empty = column(
        pairs_df.withColumn("near", similarity), "near"
    )
    assert actual == pytest.approx([1 - offset / 10 for offset in range(11)], abs=0.2)
    assert (actual[0], both_empty, one_empty) == (1, 1, 0)


def test_plan_has_no_python_udf_or_shuffle(spark, dataset, capsys):
    fingerprints.fingerprint_documents(
        spark.read.parquet(f"{dataset}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def plain_fingerprint(text):
    lanes = np.zeros(NUM_LANES, np.int64)
    for paragraph in filter(None, (text or "").replace("\r\n", "\n").split("\n")):
        for lane in range(NUM_LANES):
            seed = xxh64_intdigest((lane // 64).to_bytes(4, "little"), 42)
            sign = (
                1 if xxh64_intdigest(paragraph.encode(), seed) >> lane % 64 & 1 else -1
            )
            lanes[lane] += sign * (math.isqrt(len(paragraph)) | 1)
    return lanes


def test_fingerprints_and_similarity_match_reference_implementation(spark):
    texts = [*EDGE_CASE_TEXTS, f"{A}\n{B}\r\n{A}", f"{C}\n{B}"]
    query_text = f"{A}\n{C}"
    expected = list(map(plain_fingerprint, texts))
    query_lanes = plain_fingerprint(query_text)
    assert compute_fingerprints(spark, texts) == [lanes.tolist() for lanes in expected]
    similarity = fingerprints.estimate_similarity(
        fingerprint("text"), fingerprint(F.lit(query_text))
    )
    expected_scores = [
        max(0, 2 * (lanes @ query_lanes) / (lanes @ lanes + query_lanes @ query_lanes))
        for lanes in expected
    ]
    assert column(
        make_documents(spark, texts).withColumn("near", similarity), "near"
    ) == pytest.approx(expected_scores)
