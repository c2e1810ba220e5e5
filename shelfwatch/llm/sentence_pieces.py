"""Encode and decode text with SentencePiece BPE models, using dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair of tokens is
the encoding of that pair's text. Each prefix of a text therefore has a unique last token: the
piece that ends there and is compatible with the last token of the preceding prefix. An
Aho-Corasick automaton finds the pieces ending at each position, the prefix table records the
compatible one, and the token ids are recovered by backtracking from the end.

Token ids use the binary format described in :mod:`shelfwatch.llm.token_ids`.
"""

import math
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shelfwatch.llm.batches import (
    VOCABULARY_SLICE_BYTES,
    to_byte_buffer,
    concatenate_segments,
    from_byte_buffer,
    slice_by_bytes,
    sliced_udf,
    streaming_udf,
    text_or_empty,
)
from shelfwatch.llm.token_ids import ID_TYPE, pack_ids

SPACE_SYMBOL = "▁"

_Piece = ModelProto.SentencePiece
_WORD_SLICE_BYTES = 1 << 18

# Sentinel bytes that never occur in valid UTF-8, marking a control token and an invalid byte.
_CONTROL, _INVALID = b"\xff", b"\xfe"
_ESCAPED_BYTE_RE = re.compile("[\udc80-\udcfe]")


class PieceModel(NamedTuple):
    """A BPE vocabulary, with space symbols replaced by plain spaces. Lower ranks merge first."""

    ids: dict[str, int]
    ranks: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece model file. Raises ``ValueError`` if its settings are unsupported."""
    proto = ModelProto.FromString(Path(path).read_bytes())
    ids, ranks, byte_ids, surfaces = {}, {}, {}, []
    for token_id, piece in enumerate(proto.pieces):
        text = piece.piece.replace(SPACE_SYMBOL, " ")
        if piece.type == _Piece.NORMAL:
            ids[text], ranks[text] = token_id, -piece.score
            surfaces.append(text.encode())
        elif piece.type == _Piece.BYTE:
            byte = bytes.fromhex(text.removeprefix("<0x").removesuffix(">"))
            byte_ids[byte] = token_id
            surfaces.append(byte.replace(_CONTROL, _INVALID))
        elif piece.type == _Piece.UNKNOWN:
            surfaces.append(proto.trainer_spec.unk_surface.encode())
        elif piece.type == _Piece.CONTROL:
            surfaces.append(_CONTROL)
        else:
            raise ValueError(f"{path} has user-defined or unused pieces")
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    requirements = {
        "the merge type": trainer.model_type == TrainerSpec.BPE,
        "byte fallback": trainer.byte_fallback and len(byte_ids) == 256,
        "no normalization": not normalizer.precompiled_charsmap,
        "a leading space": normalizer.add_dummy_prefix,
        "all spaces kept": not normalizer.remove_extra_whitespaces,
        "pieces within words": not any(" " in text.lstrip(" ") for text in ids),
        "a piece for each character of a piece": set("".join(ids)) <= ids.keys(),
    }
    if missing := [name for name, is_met in requirements.items() if not is_met]:
        raise ValueError(f"{path} is not a model with {', '.join(missing)}")
    ids_by_byte = [byte_ids[byte] for byte in sorted(byte_ids)]
    return PieceModel(ids, ranks, ids_by_byte, surfaces, trainer.bos_id, trainer.eos_id)


def encode_documents(
    docs: DataFrame, model: PieceModel, with_ends: bool = True
) -> DataFrame:
    """Tokenize each full ``text`` into an ``ids`` column, adding BOS and EOS if ``with_ends``.

    Null text is treated as an empty string, which produces no tokens. No shuffle is required, and
    time and memory are linear in the text length, even for text without spaces.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PrefixTable(model)
        for texts in batches:
            words, indices, offsets = _split_words_with_spaces(texts)
            encoded = [
                pack_ids([table.encode(word) for word in words[rows].to_pylist()])
                for rows in slice_by_bytes(words, _WORD_SLICE_BYTES)
            ]
            word_ids = pa.chunked_array(encoded, pa.binary()).combine_chunks()
            for rows in slice_by_bytes(texts):
                yield concatenate_segments(
                    word_ids, indices, offsets[rows.start : rows.stop + 1]
                )

    ids = streaming_udf(encode, "binary", VOCABULARY_SLICE_BYTES)(text_or_empty("text"))
    bos, eos = (
        F.lit(np.array(n, ID_TYPE).tobytes()) for n in (model.begin_id, model.end_id)
    )
    return docs.withColumn("ids", F.concat(bos, ids, eos) if with_ends else ids)


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column. Null or empty ids give an empty string.

    Control tokens are dropped, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    surfaces = pa.array(model.surfaces, pa.binary())
    leading_space_ids = {
        token_id for text, token_id in model.ids.items() if text.startswith(" ")
    }

    def decode_row(content: bytes, ids: np.ndarray) -> str:
        stripped = content.lstrip(_CONTROL)
        if stripped and ids[len(content) - len(stripped)] in leading_space_ids:
            stripped = stripped[1:]
        try:
            return stripped.rstrip(_CONTROL).decode()
        except UnicodeDecodeError:
            escaped = stripped.decode(errors="surrogateescape").replace("\udcff", "")
            return _ESCAPED_BYTE_RE.sub("�", escaped)

    def decode(rows: pa.Array) -> pa.Array:
        content, offsets = to_byte_buffer(rows)
        ids = content.view(ID_TYPE)
        offsets = offsets // ID_TYPE.itemsize
        joined = concatenate_segments(surfaces, ids, offsets).to_pylist()
        return pa.array(
            map(decode_row, joined, np.split(ids, offsets[1:-1])), pa.string()
        )

    decoded = sliced_udf(decode, "string")(F.coalesce("ids", F.lit(b"")))
    return encoded_df.withColumn("decoded", decoded)


class PrefixTable:
    """Encodes individual words, caching the results of token pair compatibility checks."""

    REMEMBERED_PAIRS = 1 << 20

    def __init__(self, model: PieceModel):
        self._model = model
        self._automaton = ahocorasick.Automaton()
        self._verdicts: dict[str, dict[str, bool]] = {piece: {} for piece in model.ids}
        for piece, cache in self._verdicts.items():
            self._automaton.add_word(piece, (piece, len(piece), cache))
        self._automaton.make_automaton()
        self._histories: dict[str, list[tuple[float, str, str]]] = {}
        self._tested = 0

    def encode(self, word: str) -> list[int]:
        """Return the token ids of ``word``, without adding or normalizing spaces."""
        # last_token[i] is the last token of word[: i + 1]. It stays empty for an out-of-vocabulary
        # character, as does the extra entry last_token[-1], which represents the empty prefix.
        last_token = [""] * (len(word) + 1)
        for end, (piece, length, cache) in self._automaton.iter(word):
            if not last_token[end]:
                previous = last_token[end - length]
                if (
                    cache[previous]
                    if previous in cache
                    else self._test(previous, piece)
                ):
                    last_token[end] = piece
        ids, end = [], len(word) - 1
        while end >= 0:
            if piece := last_token[end]:
                ids.append(self._model.ids[piece])
                end -= len(piece)
            else:
                ids += [
                    self._model.byte_ids[byte] for byte in reversed(word[end].encode())
                ]
                end -= 1
        return ids[::-1]

    def _test(self, previous: str, piece: str) -> bool:
        self._tested += 1
        if self._tested % self.REMEMBERED_PAIRS == 0:
            for cache in self._verdicts.values():
                cache.clear()
        encodes_to_itself = self._history(piece)[-1][1] == piece
        is_compatible = encodes_to_itself and (
            not previous or self._stay_apart(previous, piece)
        )
        self._verdicts[piece][previous] = is_compatible
        return is_compatible

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE keeps two adjacent tokens separate.

        Replays both tokens' merges in rank order to check whether a merge across their boundary
        would take priority. Ties in rank go to the leftmost merge.
        """
        left_merges = iter(self._history(left))
        right_merges = iter(self._history(right))
        (left_rank, _, tail), (right_rank, head, _) = next(left_merges), next(
            right_merges
        )
        while True:
            boundary_rank = self._model.ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, head, _ = next(right_merges)
            elif left_rank < math.inf:
                left_rank, _, tail = next(left_merges)
            else:
                return True

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return a piece's merge history as (rank, first symbol, last symbol) before each merge.

        The final entry has infinite rank and holds the first and last symbols after all merges.
        """
        if piece not in self._histories:
            symbols, history = list(piece), []
            while True:
                ranks = [
                    self._model.ranks.get(a + b, math.inf) for a, b in pairwise(symbols)
                ]
                rank = min(ranks, default=math.inf)
                history.append((rank, symbols[0], symbols[-1]))
                if rank == math.inf:
                    break
                index = ranks.index(rank)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._histories[piece] = history
        return self._histories[piece]


def _split_words_with_spaces(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into dictionary-encoded words, each including its leading spaces.

    Returns the distinct words, the dictionary index of each occurrence, and per-text offsets.
    No piece crosses a word boundary. Non-empty texts are first prefixed with a space.
    """
    prefixed = pc.binary_replace_slice(
        pc.replace_substring(texts, SPACE_SYMBOL, " "), 0, 0, " "
    )
    content, offsets = to_byte_buffer(pc.if_else(pc.equal(texts, ""), texts, prefixed))
    is_space = content == ord(" ")
    is_word_start = np.zeros(len(content) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_word_start[1:-1])
    is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start)
    words = from_byte_buffer(content, starts, pa.string()).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
