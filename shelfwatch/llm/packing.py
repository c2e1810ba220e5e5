"""Pack documents into training sequences using the minimum bin slack heuristic.

Planning needs only a histogram of piece lengths, which has at most ``capacity`` rows regardless
of corpus size. A single plan therefore covers the whole corpus, and each piece's position is
derived from its rank by length.

The heuristic is from Gupta and Ho, "A new heuristic algorithm for the one-dimensional
bin-packing problem" (1999), seeded with the longest piece as in Fleszar and Hindi (2002).
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.batches import (
    VOCABULARY_SLICE_BYTES,
    lengths_to_offsets,
    streaming_udf,
    text_or_empty,
)
from shelfwatch.llm.columns import unique_column_name, with_struct_fields
from shelfwatch.llm.positions import with_prefix_sums
from shelfwatch.llm.token_ids import ID_TYPE, TextEncoder
from shelfwatch.session import temporary_table

CAPACITY = 2048


class PackingPattern(NamedTuple):
    """A layout with ``pieces[length]`` pieces of each length, repeated ``sequences`` times."""

    pieces: Counter[int]
    sequences: int


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, the ``start`` offset in the document,
    ``length`` and the binary ``ids``. A null or empty text yields one piece containing only
    ``end_id``. Rows with a null or duplicate ``doc_id`` are processed normally, and other columns
    are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return chain.from_iterable(map(TextEncoder(tokenizer_json).encode, batches))

    id_bytes = ID_TYPE.itemsize
    token_ids = streaming_udf(encode, "binary", VOCABULARY_SLICE_BYTES)(
        text_or_empty("text")
    )
    terminated_ids = F.concat(token_ids, F.lit(np.array(end_id, ID_TYPE).tobytes()))
    starts = F.sequence(
        F.lit(0), F.expr(f"length(ids) DIV {id_bytes} - 1"), F.lit(capacity)
    )
    piece_ids = F.substring(
        "ids", (F.col("start") * id_bytes + 1).cast("int"), capacity * id_bytes
    )
    return (
        docs.select("doc_id", terminated_ids.alias("ids"))
        .select("doc_id", F.posexplode(starts).alias("piece", "start"), "ids")
        .withColumn("ids", piece_ids)
        .selectExpr(
            "doc_id", "piece", "start", f"length(ids) DIV {id_bytes} AS length", "ids"
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    Pieces of equal ``length`` are ordered by a hash of ``doc_id`` and ``piece``. Duplicate rows are
    placed separately. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    rank_col = unique_column_name(pieces, "_rank")
    sort_keys = [F.col("length"), F.xxhash64("doc_id", "piece")]
    with temporary_table(pieces, compression="zstd") as materialized_df:
        counts = dict(materialized_df.groupBy(valid_length).count().collect())
        if None in counts:
            raise ValueError(
                f"{counts[None]} pieces have no length from 1 to {capacity}"
            )
        ranked_df = with_prefix_sums(materialized_df, sort_keys, {rank_col: F.lit(1)})
    return with_struct_fields(
        ranked_df, _make_placement_udf(plan_sequences(counts, capacity))(rank_col)
    ).drop(rank_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    Group size is bounded by the capacity. The offsets can be used to build an attention mask.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover exactly ``counts[length]`` pieces of each length.

    Each sequence starts with the longest remaining piece and is filled with the combination of
    other pieces that leaves the least slack. That combination stays optimal until one of its
    lengths is exhausted, so all its repeats are allocated at once and the running time does not
    grow with the number of pieces.
    """
    remaining = {
        length: counts[length]
        for length in sorted(counts, reverse=True)
        if counts[length]
    }
    patterns = []
    while remaining:
        longest = next(iter(remaining))
        available = remaining | {longest: remaining[longest] - 1}
        pieces = Counter([longest]) + solve_subset_sum(available, capacity - longest)
        repeats = min(remaining[length] // count for length, count in pieces.items())
        for length, count in pieces.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        patterns.append(PackingPattern(pieces, repeats))
    return patterns


def solve_subset_sum(counts: Mapping[int, int], max_sum: int) -> Counter[int]:
    """Return the multiset of lengths with the largest sum that does not exceed ``max_sum``.

    Ties favour earlier entries in ``counts``. Uses a bitset in which bit ``s`` is set if the lengths
    seen so far can sum to ``s``. Each count is split into groups of 1, 2, 4 and so on (binary
    splitting), which can be combined to select any number of pieces of that length.
    """
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length, count in counts.items():
        if length > max_sum:
            continue
        count = min(count, max_sum // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            count = count - group_size
            group_size = group_size * 2
        if reachable >> max_sum:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _make_placement_udf(patterns: list[PackingPattern]) -> Callable[[str], Column]:
    """Build a UDF that maps a piece's rank by length to its ``sequence_id`` and ``offset``."""
    placements, sequence_id = [], 0
    for pieces, num_sequences in patterns:
        offset = 0
        for length, count in pieces.items():
            placements.append((length, count, sequence_id, num_sequences, offset))
            offset += length * count
        sequence_id += num_sequences
    placement_table = np.array(sorted(placements), np.int64).reshape(-1, 5)
    lengths, counts, first_sequence_ids, repeats, first_offsets = placement_table.T
    first_ranks = lengths_to_offsets(counts * repeats)

    @F.arrow_udf("sequence_id long, offset long")
    def locate(ranks: pa.Array) -> pa.Array:
        row_idx = np.searchsorted(first_ranks, ranks.to_numpy(), "right") - 1
        repeat_idx, slot_idx = np.divmod(
            ranks.to_numpy() - first_ranks[row_idx], counts[row_idx]
        )
        fields = [
            first_sequence_ids[row_idx] + repeat_idx,
            first_offsets[row_idx] + slot_idx * lengths[row_idx],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return locate
