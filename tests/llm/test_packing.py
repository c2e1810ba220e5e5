import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwatch.llm import packing, queries
from shelfwatch.llm.token_ids import TextEncoder
from tests.llm.brute_force import id_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    generate_text,
    table,
)

FRAGMENTS = [
    *"aAbJÉßİΣ1.,!'<| \n\t ̌\x1c",
    "'s",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def path(vocabularies):
    return str(vocabularies / queries.PACKING_TOKENIZER)


def validate_and_group_sequences(rows, capacity):
    """Group pieces by sequence ID, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *starts, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == starts and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_tokenizers_library(vocabularies, name):
    tokenizer = Tokenizer.from_file(str(vocabularies / name))
    encoder = TextEncoder(tokenizer.to_str())

    @settings(deadline=None, max_examples=300)
    @for_all(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def check(texts):
        expected = [
            id_bytes(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts
        ]
        assert pa.concat_arrays(encoder.encode(pa.array(texts))).to_pylist() == expected

    check()


@for_all(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 40))
def test_subset_sum_is_optimal(lengths, capacity):
    selected = packing.solve_subset_sum(Counter(lengths), capacity)
    sums = {
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    }
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


def test_plan_beats_first_fit_and_scales_to_large_counts():
    # First-fit decreasing would pair the length-4 pieces and need a sixth more sequences.
    plan = packing.plan_sequences({4: 10**12, 3: 2 * 10**12}, capacity=10)
    assert plan == [({4: 1, 3: 2}, 10**12)]


def test_edge_case_documents_round_trip_through_packing(spark, path, as_on_a_cluster):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, generate_text(3000, 1)]),
        (None, "b"),
        (3, "a"),
    ]
    docs = make_documents_with_ids(spark, rows).withColumns(
        {"ids": F.lit("x"), "length": F.lit(-1)}
    )
    pieces_df = packing.split_into_pieces(docs, path, 16).withColumns(
        {"offset": F.lit(7), "_rank": F.lit(1)}
    )
    packed_df = packing.pack_pieces(pieces_df, 16)
    packed_rows = packed_df.collect()

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), 16)):
            expected[doc_id, piece_index, start, id_bytes(ids[start : start + 16])] += 1
    assert (
        Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in packed_rows)
        == expected
    )
    assert {row["_rank"] for row in packed_rows} == {1}
    assert {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(piece.ids for piece in pieces)
        for sequence_id, pieces in validate_and_group_sequences(packed_rows, 16).items()
    }


def test_empty_input_returns_no_pieces(spark, path):
    assert (
        packing.pack_pieces(
            packing.split_into_pieces(make_documents(spark, []), path)
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_lengths(spark, length):
    pieces_df = table(
        spark, [(1, 0, length)], doc_id=pa.int64(), piece=pa.int32(), length=pa.int64()
    )
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        packing.pack_pieces(pieces_df, 8)


def test_dataset_packing_is_lossless_and_near_optimal(spark, dataset, given, path):
    rows = queries.packed_pieces(spark, dataset).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, doc in given.items():
        ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0]
        starts = range(0, len(ids), 2048)
        expected += [
            (doc_id, n, zlib.crc32(id_bytes(ids[n : n + 2048]))) for n in starts
        ]
    assert sorted((row.doc_id, row.start, row.ids_crc32) for row in rows) == expected
    min_sequences = math.ceil(sum(row.length for row in rows) / 2048)
    assert len(validate_and_group_sequences(rows, 2048)) <= min_sequences + 1
