import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwatch.llm import queries
from shelfwatch.llm.harmonic_packing import (
    Piece,
    split_document,
    fill_bins,
    pack_harmonic,
    padding_report,
    tokenize_documents,
)
from shelfwatch.llm.packing import assemble_sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_with_ids,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def vocabulary(vocabularies):
    return str(vocabularies / queries.PACKING_TOKENIZER)


def encode_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def make_document_piece(doc_id, num_tokens):
    return Piece(doc_id, 0, num_tokens, num_tokens, encode_token_ids(range(num_tokens)))


def group_rows(rows, key, order):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order]):
        groups[row[key]].append(row)
    return groups


def assert_valid_sequences(rows, capacity):
    for pieces in group_rows(rows, "sequence_id", "offset").values():
        *offsets, num_tokens = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets
        assert num_tokens <= capacity
        if size_class := pieces[0].size_class:
            assert [capacity // piece.length for piece in pieces] == [
                size_class
            ] * size_class
        else:
            assert num_tokens == capacity or num_tokens.bit_count() == 1


def test_query_packs_each_token_once_with_low_padding(
    spark, dataset, given, vocabulary
):
    packed_df = queries.harmonic_pieces(spark, dataset)
    assert "Exchange" not in packed_df._jdf.queryExecution().executedPlan().toString()
    rows = packed_df.collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    assert_valid_sequences(rows, 4096)
    pieces_by_doc = group_rows(rows, "doc_id", "start")
    assert pieces_by_doc.keys() == given.keys()
    for doc_id, pieces in pieces_by_doc.items():
        ids = [
            *tokenizer.encode(
                given[doc_id]["text"] or "", add_special_tokens=False
            ).ids,
            2,
        ]
        bounds = list(accumulate((piece.length for piece in pieces), initial=0))
        assert [piece.start for piece in pieces] + [len(ids)] == bounds
        for piece, end in zip(pieces, bounds[1:]):
            assert piece.ids_crc32 == zlib.crc32(
                encode_token_ids(ids[piece.start : end])
            )
            assert piece.doc_tokens == len(ids)
    report = {row.size_class: row for row in padding_report(packed_df).collect()}
    total_tokens = sum(row.tokens for row in report.values())
    assert sum(row.padding for row in report.values()) < 0.01 * total_tokens
    assert report[None].tokens < 0.15 * total_tokens


@for_all(
    st.integers(1, 9000),
    st.sampled_from([7, 100, 4096]),
    st.sampled_from([0, 0.01, 0.2, 1]),
)
def test_split_preserves_tokens_and_respects_max_padding(
    num_tokens, capacity, max_padding
):
    pieces = list(
        split_document(make_document_piece(1, num_tokens), capacity, max_padding)
    )
    assert b"".join(piece.ids for piece in pieces) == encode_token_ids(
        range(num_tokens)
    )
    padding = sum(
        capacity // (capacity // piece.length) - piece.length for piece in pieces
    )
    assert padding <= max_padding * num_tokens
    min_pieces = -(-num_tokens // capacity)
    assert len(pieces) <= min_pieces + (0 if max_padding == 1 else 4)


@for_all(st.lists(st.integers(1, 12)))
def test_bins_match_naive_chunking_per_size_class(lengths):
    pieces = [
        make_document_piece(doc_id, length) for doc_id, length in enumerate(lengths)
    ]
    bins = list(fill_bins(pieces, 12))
    for count in range(1, 13):
        members = [
            piece for piece in pieces if 12 / (count + 1) < piece.length <= 12 / count
        ]
        chunks = [
            members[end - count : end] for end in range(count, len(members) + 1, count)
        ]
        assert [bin_.pieces for bin_ in bins if bin_.size_class == count] == chunks
    packed_tokens = [
        (piece.doc_id, token)
        for bin_ in bins
        for piece in bin_.pieces
        for token in np.frombuffer(piece.ids, "<u4")
    ]
    assert sorted(packed_tokens) == [
        (n, token) for n, size in enumerate(lengths) for token in range(size)
    ]


def test_sequence_ids_are_unique_across_tasks(spark):
    rng = random.Random(2)
    rows = [
        (n, encode_token_ids([n] * (30 if n % 3 else rng.randint(1, 300))))
        for n in range(600)
    ]
    tokenized_df = table(
        spark, [*rows, (-1, None), (-2, b"")], doc_id=pa.int32(), ids=pa.binary()
    )
    packed_df = pack_harmonic(tokenized_df, capacity=100).coalesce(1)
    assert_valid_sequences(packed_df.collect(), 100)
    ids = b"".join(row.ids for row in assemble_sequences(packed_df).collect())
    assert encode_token_ids(np.sort(np.frombuffer(ids, "<u4"))) == b"".join(
        ids for _, ids in rows
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, vocabulary):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(200_000, 1)]),
        (None, "no id"),
        *[(50, "twice")] * 2,
    ]
    colliding_columns = {
        name: F.lit("mine") for name in ("ids", "task", "start", "sequence_id")
    }
    docs = make_documents_with_ids(spark, rows).withColumns(colliding_columns)
    packed_rows = pack_harmonic(
        tokenize_documents(docs, vocabulary, end_id=2)
    ).collect()
    assert_valid_sequences(packed_rows, 4096)
    encode = Tokenizer.from_file(vocabulary).encode
    expected = [
        (str(doc_id), *token)
        for doc_id, text in rows
        for token in enumerate([*encode(text or "", add_special_tokens=False).ids, 2])
    ]
    actual = [
        (str(piece.doc_id), *token)
        for piece in packed_rows
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    ]
    assert sorted(actual) == sorted(expected)


def test_empty_input_returns_no_rows_and_zero_capacity_raises(spark, vocabulary):
    tokenized_df = tokenize_documents(
        make_documents_with_ids(spark, []), vocabulary, end_id=2
    )
    assert pack_harmonic(tokenized_df).collect() == []
    with pytest.raises(ValueError, match="capacity"):
        pack_harmonic(tokenized_df, capacity=0)
