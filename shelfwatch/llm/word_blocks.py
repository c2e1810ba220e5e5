"""Store a corpus as sharded blocks of dictionary-encoded words for cheap repeated scans."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.batches import (
    VOCABULARY_SLICE_BYTES,
    to_byte_buffer,
    from_byte_buffer,
    lengths_to_offsets,
    slice_by_bytes,
    split_words,
    text_or_empty,
)
from shelfwatch.session import new_scratch_path

UNDETERMINED_LANG = "und"

# Characters that a phrase cannot span, and the sentinel ID that represents them in a block.
DELIMITERS = b".,;:!?\n\v\f\r"
DELIMITER_ID = -1

_IS_DELIMITER = np.isin(np.arange(256), list(DELIMITERS))
_BLOCK_SCHEMA = "shard long, lang string, n_words long, words string, numbers binary"

# Rows are megabytes each. One row group per row lets readers load it alone or prune it by shard.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


class Block(NamedTuple):
    """Dictionary-encoded texts of one language: ``numbers`` indexes into the distinct ``words``.

    ``DELIMITER_ID`` terminates every segment of words, including the last.
    """

    lang: str
    words: pa.Array
    numbers: np.ndarray


def store_blocks(docs: DataFrame, shards: int) -> DataFrame:
    """Write the full texts as blocks, each with its ``shard``, ``lang`` and ``n_words``.

    ASCII letters are lowercased, and words are split on spaces, tabs and ``DELIMITERS``. Each task
    assigns its blocks to shards round-robin, which avoids a shuffle.
    """
    texts_df = docs.select(
        F.coalesce(F.make_valid_utf8("lang"), F.lit(UNDETERMINED_LANG)).alias("lang"),
        text_or_empty("text").alias("text"),
        F.spark_partition_id().alias("task"),
    )
    scratch_path = new_scratch_path(docs.sparkSession, "blocks")
    blocks = texts_df.mapInArrow(partial(_encode_blocks, shards), _BLOCK_SCHEMA)
    blocks.write.options(**_WRITE_OPTIONS).parquet(scratch_path)
    return docs.sparkSession.read.schema(_BLOCK_SCHEMA).parquet(scratch_path)


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize the blocks in one partition of the :func:`store_blocks` output."""
    for batch in batches:
        for row in range(len(batch)):
            words = pc.split_pattern(batch["words"][row : row + 1], " ").flatten()
            word_ids = np.frombuffer(batch["numbers"][row].as_buffer(), np.int32)
            yield Block(batch["lang"][row].as_py(), words, word_ids)


def _encode_blocks(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], VOCABULARY_SLICE_BYTES)
    )
    for chunk_index, chunk in enumerate(chunks):
        shard = (chunk["task"][0].as_py() + chunk_index) % shards
        for lang, texts in _group_by_language(chunk):
            words, word_ids, offsets = split_words(_split_segments(texts))
            if len(word_ids):
                row = {
                    "shard": shard,
                    "lang": lang,
                    "n_words": len(word_ids),
                    "words": " ".join(words.to_numpy(zero_copy_only=False)),
                    "numbers": np.insert(
                        word_ids, offsets[1:][np.diff(offsets) > 0], DELIMITER_ID
                    ).tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row])
    pa.default_memory_pool().release_unused()


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    langs = batch["lang"].dictionary_encode()
    lang_ids = langs.indices.to_numpy()
    groups = np.split(
        np.argsort(lang_ids, kind="stable"),
        lengths_to_offsets(np.bincount(lang_ids))[1:-1],
    )
    return zip(langs.dictionary.to_pylist(), map(batch["text"].take, groups))


def _split_segments(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and split the texts at each delimiter, replacing it with a space."""
    content, offsets = to_byte_buffer(pc.ascii_lower(texts))
    delimiter_offsets = np.flatnonzero(_IS_DELIMITER[content])
    cleaned = content.copy()
    cleaned[delimiter_offsets] = ord(" ")
    return from_byte_buffer(
        cleaned, np.sort(np.concatenate([offsets, delimiter_offsets])), pa.string()
    )
