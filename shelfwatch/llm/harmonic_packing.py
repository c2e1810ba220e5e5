"""Harmonic bin packing of training sequences in one pass, with no shuffle or global planning.

A piece has size class ``k`` if ``k`` pieces of its length fit in a sequence but ``k + 1`` don't.
Any ``k`` pieces of class ``k`` therefore form a sequence, so partitions are packed independently
with just one open sequence per class (Lee and Lee, "A simple on-line bin-packing algorithm",
1985).

The basic algorithm can leave up to half of a sequence as padding. To reduce this, a document is
split if its last piece would be much shorter than the maximum length of its class. Pieces left over
at the end of a partition are concatenated into sequences that need no padding, because they are
either full or have a power-of-two length.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfwatch.llm.batches import VOCABULARY_SLICE_BYTES, streaming_udf, text_or_empty
from shelfwatch.llm.token_ids import ID_TYPE, TextEncoder

CAPACITY = 4096

# The low bits of a sequence ID hold its index in the partition, and the rest hold the partition ID.
_SEQUENCE_BITS = 33
_TOKENS_PER_BATCH = 1 << 19
_PACKED_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary,"
    " sequence_id long, offset long, size_class int"
)


class Piece(NamedTuple):
    """A span of ``length`` tokens at ``start`` in a document, with its binary-encoded ``ids``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, offset: int, length: int) -> "Piece":
        ids = self.ids[offset * ID_TYPE.itemsize : (offset + length) * ID_TYPE.itemsize]
        return Piece(self.doc_id, self.start + offset, length, self.doc_tokens, ids)


class Bin(NamedTuple):
    """A packed sequence of ``size_class`` pieces. Bins of leftover pieces have no size class."""

    pieces: list[Piece]
    size_class: int | None


def tokenize_documents(
    docs_df: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize each full ``text`` into binary ``ids`` ending in ``end_id``. Null counts as empty."""
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return chain.from_iterable(
            map(TextEncoder(tokenizer_definition).encode, batches)
        )

    ids = streaming_udf(encode, "binary", VOCABULARY_SLICE_BYTES)(text_or_empty("text"))
    return docs_df.withColumn(
        "ids", F.concat(ids, F.lit(np.array(end_id, ID_TYPE).tobytes()))
    )


def pack_harmonic(
    tokenized_df: DataFrame, capacity: int = CAPACITY, max_padding: float = 0.01
) -> DataFrame:
    """Pack the ``ids`` of documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``,
    ``ids``, ``sequence_id``, a contiguous ``offset`` in the sequence, and the sequence's
    ``size_class``. A document is split only if it is too long, or would fall short of its class's
    maximum length by more than ``max_padding`` times its token count. Setting ``max_padding`` to 1
    disables the second kind of split.

    Rows with a null or duplicate ``doc_id`` are packed like any other, rows without token IDs
    produce no pieces, and other columns are ignored. Packing within a size class depends on row
    order, so read the documents from files or materialize the result before reusing it.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive, and max_padding must not be negative"
        )
    schema = DataType.fromDDL(_PACKED_SCHEMA)
    input_df = tokenized_df.select(
        F.col("doc_id").cast("long"), "ids", F.spark_partition_id().alias("task")
    )
    return input_df.mapInArrow(
        partial(_pack_partition, capacity, max_padding, to_arrow_type(schema)), schema
    )


def padding_report(packed_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Count ``sequences``, ``pieces``, ``tokens`` and ``padding`` tokens per ``size_class``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences_df = packed_df.groupBy("size_class", "sequence_id").agg(
        F.count("*").alias("pieces"), F.sum("length").alias("tokens")
    )
    padding = F.when(F.bit_count("tokens") == 1, 0).otherwise(
        capacity - F.col("tokens")
    )
    return sequences_df.groupBy("size_class").agg(
        F.count("*").alias("sequences"),
        F.sum("pieces").alias("pieces"),
        F.sum("tokens").alias("tokens"),
        F.sum(padding).alias("padding"),
    )


def split_document(
    document: Piece, capacity: int, max_padding: float
) -> Iterator[Piece]:
    """Split a document into pieces of their class's maximum length. The last may be a bit shorter.

    Splitting a piece of class ``k`` leaves a remainder of at most about ``capacity / k**2``, so few
    splits are needed.
    """
    offset = 0
    while offset < document.length:
        length = min(document.length - offset, capacity)
        size_class = capacity // length
        if capacity // size_class - length > max_padding * document.length:
            length = capacity // (size_class + 1)
        yield document.part(offset, length)
        offset += length


def fill_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[Bin]:
    """Group pieces into bins by size class, yielding a class ``k`` bin once it has ``k`` pieces.

    At most ``2 * capacity**0.5`` bins are open at a time.
    """
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield Bin(open_bins.pop(size_class), size_class)
    yield from _pack_leftovers(list(chain.from_iterable(open_bins.values())), capacity)


def _pack_leftovers(leftovers: list[Piece], capacity: int) -> Iterator[Bin]:
    remaining_tokens = sum(piece.length for piece in leftovers)
    while remaining_tokens:
        free_space = (
            capacity
            if remaining_tokens >= capacity
            else 1 << (remaining_tokens.bit_length() - 1)
        )
        remaining_tokens = remaining_tokens - free_space
        pieces = []
        while free_space:
            piece = leftovers.pop()
            if piece.length > free_space:
                leftovers.append(piece.part(free_space, piece.length - free_space))
                piece = piece.part(0, free_space)
            pieces.append(piece)
            free_space -= piece.length
        yield Bin(pieces, None)


def _pack_partition(
    capacity: int,
    max_padding: float,
    row_type: pa.StructType,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(filter(len, batches), None)) is None:
        return
    documents = chain.from_iterable(map(_iter_documents, chain([first_batch], batches)))
    pieces = chain.from_iterable(
        split_document(document, capacity, max_padding) for document in documents
    )
    bins = enumerate(
        fill_bins(pieces, capacity), first_batch["task"][0].as_py() << _SEQUENCE_BITS
    )
    while bin_batch := list(islice(bins, _TOKENS_PER_BATCH // capacity + 1)):
        rows = [
            row
            for sequence_id, packed_bin in bin_batch
            for row in _bin_to_rows(sequence_id, packed_bin)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _iter_documents(batch: pa.RecordBatch) -> Iterator[Piece]:
    for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["ids"]):
        ids = value.as_py() or b""
        num_tokens = len(ids) // ID_TYPE.itemsize
        yield Piece(doc_id, 0, num_tokens, num_tokens, ids)


def _bin_to_rows(sequence_id: int, packed_bin: Bin) -> Iterator[tuple]:
    offset = 0
    for piece in packed_bin.pieces:
        yield (*piece, sequence_id, offset, packed_bin.size_class)
        offset += piece.length
