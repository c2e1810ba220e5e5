"""Encode text as token IDs using a Hugging Face ``tokenizers`` file.

IDs are packed into one binary value per text as little-endian unsigned 32-bit integers, the layout
that training data loaders memory-map.
"""

import os
import string
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from shelfwatch.llm.batches import (
    concatenate_segments,
    from_byte_buffer,
    lengths_to_offsets,
    slice_by_bytes,
    split_words,
)

ID_TYPE = np.dtype("<u4")

# Keep batches small: the library allocates over 100 bytes per returned token.
_ENCODE_BATCH_BYTES = 1 << 14

_PUNCTUATION = "!#$%&*,.:;?"
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
_PROBE_TEXT = "One two,  Three!?\nFOUR\tcafé. Übung:; groß it's 4.5% (six) seven#$%&* "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def pack_ids(id_lists: Sequence[Sequence[int]]) -> pa.Array:
    """Pack each list of token IDs into one binary value."""
    offsets = lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE, offsets[-1])
    return from_byte_buffer(ids, offsets * ID_TYPE.itemsize, pa.binary())


class TextEncoder:
    """Encodes texts without added special tokens, truncation or padding.

    If the tokenizer ignores case and whitespace and splits letters from punctuation, each distinct
    word is encoded only once. Plain words also go directly to the tokenizer's model, because
    normalization and pre-tokenization cost more than merging. A probe text checks that this fast
    path gives the same IDs; if it doesn't, the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer or WhitespaceSplit()
        self._spellings = [
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(chr(code)))
            for code in range(256)
        ]
        probe = pa.array(
            [
                _PROBE_TEXT,
                *map(str, self._tokenizer.get_added_tokens_decoder().values()),
            ]
        )
        self._by_word = pa.concat_arrays(
            self._encode_by_word(probe)
        ) == self._encode_whole(probe)

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield batches of packed token IDs in input order. Texts must be non-null."""
        if self._by_word:
            return self._encode_by_word(texts)
        return (self._encode_whole(texts[rows]) for rows in slice_by_bytes(texts))

    def _encode_by_word(self, texts: pa.Array) -> Iterator[pa.Array]:
        words, indices, offsets = split_words(texts)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        plain_words = pc.utf8_lower(pc.if_else(is_plain, words, ""))
        word_ids = pc.binary_join_element_wise(
            _encode_distinct(
                self._encode_plain, pc.ascii_rtrim(plain_words, _PUNCTUATION)
            ),
            _encode_distinct(self._encode_plain, pc.utf8_ltrim(plain_words, _LETTERS)),
            _encode_distinct(self._encode_whole, pc.if_else(is_plain, "", words)),
            b"",
        )
        for rows in slice_by_bytes(texts):
            yield concatenate_segments(
                word_ids, indices, offsets[rows.start : rows.stop + 1]
            )

    def _encode_plain(self, parts: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spellings

        def encode_part(part: str) -> list[int]:
            translated = part if part.isascii() else part.translate(char_map)
            return [token.id for token in tokenize(translated)]

        return _encode_in_batches(lambda batch: list(map(encode_part, batch)), parts)

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return _encode_in_batches(
            lambda batch: [encoding.ids for encoding in encode(batch)], texts
        )


def _encode_distinct(
    encode: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    dict_array = texts.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


def _encode_in_batches(
    encode: Callable[[list[str]], list[list[int]]], texts: pa.Array
) -> pa.Array:
    batches = (
        texts[rows].to_pylist() for rows in slice_by_bytes(texts, _ENCODE_BATCH_BYTES)
    )
    return pa.concat_arrays([pack_ids(encode(batch)) for batch in batches])
