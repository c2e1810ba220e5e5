"""Exact per-line word, character and repetition counts, vectorized over a batch of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwatch.llm.batches import (
    to_byte_buffer,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
    sum_segments,
)

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3


class LineStats(NamedTuple):
    """The non-blank lines of a batch and their counts; ``offsets`` delimits each text's lines."""

    texts: pa.Array
    offsets: np.ndarray
    words: np.ndarray
    word_chars: np.ndarray
    symbols: np.ndarray
    digits: np.ndarray
    capitals: np.ndarray
    punctuation: np.ndarray
    is_duplicate: np.ndarray
    repeat_words: np.ndarray


def compute_line_stats(texts: pa.Array) -> LineStats:
    """Compute line statistics for non-null texts, splitting on line feeds and then ASCII whitespace.

    A line is a duplicate if it equals an earlier line in the same text. ``repeat_words`` counts the
    words in any three-word window that occurs more than once in the text. Windows can span lines.
    """
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    offsets = lengths_to_offsets(lines_by_text.value_lengths().to_numpy())
    _, word_ids, word_offsets = split_words(lines)
    is_repeat = _in_repeated_window(word_ids, word_offsets[offsets])

    non_blank_indices = np.flatnonzero(np.diff(word_offsets))
    lines = lines.take(non_blank_indices)
    offsets = np.searchsorted(non_blank_indices, offsets)
    word_offsets = np.append(word_offsets[non_blank_indices], len(word_ids))
    byte_buffer, byte_offsets = to_byte_buffer(lines)

    def count_chars(characters: str) -> np.ndarray:
        lookup_table = bytes(chr(byte) in characters for byte in range(256))
        match_positions = np.flatnonzero(
            np.frombuffer(byte_buffer.tobytes().translate(lookup_table), bool)
        )
        return np.diff(np.searchsorted(match_positions, byte_offsets))

    # Each (text, line) pair gets its ID in order of first occurrence.
    pair_ids = _encode_pairs(
        offsets_to_segment_ids(offsets), lines.dictionary_encode().indices.to_numpy()
    )
    return LineStats(
        texts=lines,
        offsets=offsets,
        words=np.diff(word_offsets),
        word_chars=pc.utf8_length(lines).to_numpy() - count_chars(string.whitespace),
        symbols=count_chars(SYMBOLS),
        digits=count_chars(string.digits),
        capitals=count_chars(string.ascii_uppercase),
        punctuation=count_chars(string.punctuation),
        is_duplicate=np.diff(np.maximum.accumulate(pair_ids), prepend=-1) == 0,
        repeat_words=sum_segments(is_repeat, word_offsets),
    )


def _in_repeated_window(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    text_ids = offsets_to_segment_ids(offsets)
    starts = np.flatnonzero(
        text_ids[: 1 - WINDOW_WORDS] == text_ids[WINDOW_WORDS - 1 :]
    )
    prefix_ids = text_ids[starts]
    # A window can only repeat if its prefix does, so prune the candidates after each word.
    for i in range(WINDOW_WORDS):
        prefix_ids = _encode_pairs(prefix_ids, word_ids[starts + i])
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return mask


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )
