import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shelfwatch.llm import queries, sentence_pieces
from tests.llm.brute_force import id_bytes, sha256
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def library(vocabularies):
    return SentencePieceProcessor(model_file=str(vocabularies / queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def model(vocabularies):
    return sentence_pieces.load_piece_model(str(vocabularies / queries.PIECE_MODEL))


def test_prefix_table_matches_sentencepiece_bpe(model, library):
    prefix_table = sentence_pieces.PrefixTable(model)
    char_runs = st.tuples(st.sampled_from(" a=-*.0\r"), st.integers(1, 70)).map(
        lambda r: r[0] * r[1]
    )
    fragments = st.sampled_from(sorted(model.ids)) | char_runs | st.text(max_size=2)

    @settings(deadline=None, max_examples=1000)
    @for_all(st.lists(fragments, min_size=1).map("".join).filter(bool))
    def check(text):
        assert prefix_table.encode(f" {text}".replace("▁", " ")) == library.encode(text)

    check()


def test_edge_case_texts_round_trip(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "  a  b ",
        "▁a▁ b",
        "<s> <unk>",
        "\0�",
        " " * 99 + "x",
    ]
    texts += [generate_text(50_000, 1), generate_text(20_000, 2).replace(" ", "")]
    docs = make_documents(spark, texts).withColumns(
        {"ids": F.lit(1), "decoded": F.lit(1)}
    )
    encoded_df = sentence_pieces.encode_documents(docs, model)
    rows = sorted(sentence_pieces.decode_documents(encoded_df, model).collect())
    expected = [
        library.encode(text or "", add_bos=True, add_eos=True) for text in texts
    ]
    assert [row.ids for row in rows] == list(map(id_bytes, expected))
    assert [row.decoded for row in rows] == list(map(library.decode, expected))


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    # Deliberately malformed: truncated UTF-8 sequences and control IDs inside a multi-byte character.
    id_lists = [
        [],
        [0],
        [0, 264],
        [35, 264],
        [28705, 264],
        [1, 1, 264, 2, 264],
        [258, 264],
        [1, 2],
    ]
    id_lists += [
        [243, 162],
        [243, 162, 264, 200, 68],
        [229, 153, 132, 264],
        [198, 1, 172],
    ]
    encoded_df = table(
        spark,
        enumerate([*map(id_bytes, id_lists), None]),
        doc_id=pa.int8(),
        ids=pa.binary(),
    )
    decoded_df = sentence_pieces.decode_documents(encoded_df, model)
    assert column(decoded_df, "decoded") == [
        *(library.decode(ids) or "" for ids in id_lists),
        "",
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_encodes_to_no_ids(spark, model, texts):
    encoded_df = sentence_pieces.encode_documents(
        make_documents(spark, texts), model, with_ends=False
    )
    assert column(encoded_df, "ids") == [b""] * len(texts)


def test_rejects_non_bpe_models(vocabularies, tmp_path):
    proto = ModelProto.FromString((vocabularies / queries.PIECE_MODEL).read_bytes())
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="the merge type"):
        sentence_pieces.load_piece_model(str(tmp_path / "other.model"))


def test_dataset_round_trip_matches_sentencepiece(spark, dataset, given, library):
    expected = []
    for doc_id, doc in given.items():
        ids = library.encode(doc["text"], add_bos=True, add_eos=True)
        expected.append(
            (doc_id, len(ids), sha256(id_bytes(ids)), sha256(library.decode(ids)))
        )
    assert (
        sorted(map(tuple, queries.piece_round_trips(spark, dataset).collect()))
        == expected
    )
