"""Exact counts of all frequent phrases using dynamic itemset counting.

The corpus is split into shards that are scanned round-robin, one per step. Single words are counted
from the first step. Counting of a longer phrase starts one step after both its prefix (all but the
last word) and its suffix (all but the first word) reach the threshold, even if their counts are
still partial. Phrases of all lengths therefore share the same scans, and a counter is complete
once it has covered every shard exactly once.

Based on Brin, Motwani, Ullman and Tsur, "Dynamic itemset counting and implication rules for market
basket data" (1997). There is no candidate generation: a counter is created lazily when its phrase
occurs. Counters are stored in a table that is hash-partitioned into buckets of bounded size.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwatch.llm.batches import to_byte_buffer
from shelfwatch.llm.word_blocks import DELIMITER_ID, Block, read_blocks, store_blocks
from shelfwatch.operators.arguments import require_between
from shelfwatch.operators.joins import join_aggregate
from shelfwatch.session import materialize_and_cleanup, temporary_table
from shelfwatch.sources.tables import empty_dataframe

# Corpus words per counter bucket. Each bucket is merged in memory by a single task.
WORDS_PER_BUCKET = 1 << 21

# Size limits for the broadcast sketch, which uses one byte per slot.
MIN_SLOTS, MAX_SLOTS = 1 << 12, 1 << 26
_NEVER_FREQUENT = np.iinfo(np.uint8).max

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SERIALIZED_COUNTERS_SCHEMA = "lang string, bucket long, parcel binary"

RecordBatches = Iterator[pa.RecordBatch]


class ScanConfig(NamedTuple):
    """Scan parameters shared by all tasks."""

    min_count: int
    max_words: int
    shards: int
    buckets: int
    slots: int


class FrequentPhraseSketch(NamedTuple):
    """Bloom-filter-style sketch of the first step at which each phrase is known to be frequent.

    The number of frequent phrases grows with the corpus, so each is hashed to two slots of a
    fixed-size array, and a slot keeps the first step written to it. A collision can only make a
    phrase appear frequent too early. Its extensions are then counted earlier or unnecessarily, but
    still for exactly one pass over the shards.
    """

    steps: np.ndarray

    def frequent_from(self, hashes: np.ndarray) -> np.ndarray:
        return np.maximum(
            *map(self.steps.take, _hashes_to_slots(hashes, len(self.steps)))
        )

    def mark(self, slots: np.ndarray, step: int) -> bool:
        """Write ``step`` to the unset ``slots`` and return whether any new counters may start."""
        unmarked_slots = slots[self.steps[slots] == _NEVER_FREQUENT]
        self.steps[unmarked_slots] = step
        return len(unmarked_slots) > 0


def count_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    shards: int = 3,
    max_slots: int = MAX_SLOTS,
) -> DataFrame:
    """Count phrases of 1 to ``max_words`` words that occur at least ``min_count`` times per language.

    Returns ``lang``, ``phrase``, the exact ``count`` (including overlapping occurrences),
    ``counted_from`` (the step at which counting began) and ``n`` (the language's total word count).
    ASCII letters are lowercased, words are joined by a single space, and phrases never span
    ``.,;:!?`` or a line break. ``shards`` and ``max_slots`` only affect performance.

    A null ``text`` is treated as empty and a null ``lang`` as ``und``. Texts are never truncated,
    duplicate rows are each counted, other columns are ignored, and empty input gives empty output.
    """
    if min(min_count, max_words, max_slots) < 1:
        raise ValueError("min_count, max_words and max_slots must be positive")
    require_between("shards", shards, 1, (_NEVER_FREQUENT - 1) // max_words)

    def compute_counts() -> DataFrame:
        blocks_df = store_blocks(docs, shards)
        total_words = blocks_df.agg(F.sum("n_words")).first()[0] or 1
        num_slots = min(max_slots, MIN_SLOTS + 4 * total_words // min_count)
        config = ScanConfig(
            min_count,
            max_words,
            shards,
            math.ceil(total_words / WORDS_PER_BUCKET),
            num_slots,
        )
        totals_df = blocks_df.groupBy("lang").agg(F.sum("n_words").alias("n"))
        return join_aggregate(
            _run_scan_cycles(blocks_df, config), totals_df, ["lang"], "inner"
        )

    return materialize_and_cleanup(docs.sparkSession, "phrases", compute_counts)


def _run_scan_cycles(blocks_df: DataFrame, cycle: ScanConfig) -> DataFrame:
    """Scan the shards round-robin until the most recently started counters have covered them all.

    Counters are checkpointed after every step, so losing an executor recomputes only part of a step.
    """
    spark = blocks_df.sparkSession
    sketch = FrequentPhraseSketch(np.full(cycle.slots, _NEVER_FREQUENT, np.uint8))
    counters_df = empty_dataframe(spark, _SERIALIZED_COUNTERS_SCHEMA)
    step = last_start_step = 0
    with ExitStack() as stack:
        while step < last_start_step + cycle.shards:
            broadcast_steps = spark.sparkContext.broadcast(sketch.steps)
            shard_df = blocks_df.filter(F.col("shard") == step % cycle.shards)
            merged_df = (
                shard_df.mapInArrow(
                    partial(_scan_blocks, cycle, step, broadcast_steps),
                    _SERIALIZED_COUNTERS_SCHEMA,
                )
                .union(counters_df)
                .groupBy("lang", "bucket")
                .applyInArrow(
                    _make_counter_merger(cycle, step),
                    f"{_SERIALIZED_COUNTERS_SCHEMA}, slots array<long>",
                )
            )
            # Delete the previous step's checkpoint only after the new one has been written.
            with stack.pop_all():
                checkpoint_df = stack.enter_context(temporary_table(merged_df))
            broadcast_steps.destroy()
            counters_df, step = checkpoint_df.drop("slots").dropna(), step + 1
            if sketch.mark(_collect_distinct_slots(checkpoint_df), step):
                last_start_step = step
        schema = "lang string, phrase string, counted_from int, count long"
        return materialize_and_cleanup(
            spark,
            "counted",
            lambda: counters_df.mapInArrow(_expand_counter_batches, schema),
        )


def _collect_distinct_slots(df: DataFrame) -> np.ndarray:
    """Collect the distinct slots via a bitmap, whose size is bounded regardless of phrase count."""
    slots_df = df.select(F.explode("slots").alias("slot"))
    bitmask = F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")
    bitmap = (
        slots_df.groupBy(F.expr("slot DIV 64").alias("word")).agg(bitmask).toArrow()
    )
    flags = np.unpackbits(
        bitmap["bits"].to_numpy().astype("<i8").view(np.uint8), bitorder="little"
    )
    row_indices, bit_indices = np.divmod(np.flatnonzero(flags), 64)
    return bitmap["word"].to_numpy()[row_indices] * 64 + bit_indices


def _scan_blocks(
    cycle: ScanConfig, step: int, steps: Broadcast, batches: RecordBatches
) -> RecordBatches:
    """Pre-aggregate counts map-side, so even the most common phrase is emitted once per block."""
    for block in read_blocks(batches):
        if count_tables := list(
            _count_block(block, cycle, step, FrequentPhraseSketch(steps.value))
        ):
            yield _serialize_counters(
                block.lang, pa.concat_tables(count_tables).sort_by("bucket")
            )
    pa.default_memory_pool().release_unused()


def _count_block(
    block: Block, cycle: ScanConfig, step: int, sketch: FrequentPhraseSketch
) -> Iterator[pa.Table]:
    """Yield a table of counts per phrase length, for the counters that are active at this step."""
    word_hashes = _hash_words(block.lang, block.words)
    starts = np.flatnonzero(block.numbers != DELIMITER_ID)
    hashes = word_hashes[block.numbers[starts]]
    start_steps = np.zeros(len(starts), np.uint8)
    for length in range(1, cycle.max_words + 1):
        if length > 1:
            # Guard against collisions: a phrase can't be frequent before its counter starts.
            frequent_steps = np.maximum(sketch.frequent_from(hashes), start_steps)
            eligible_steps = np.maximum(frequent_steps[:-1], frequent_steps[1:])
            eligible = np.flatnonzero((eligible_steps <= step) & (np.diff(starts) == 1))
            starts = starts[eligible]
            start_steps = eligible_steps[eligible]
            hashes = _extend_hashes(
                hashes[eligible], word_hashes[block.numbers[starts + length - 1]]
            )
        if len(active := np.flatnonzero(step - start_steps < cycle.shards)):
            buckets = (hashes[active] % np.uint64(cycle.buckets)).astype(np.int64)
            yield _aggregate_occurrences(
                block, starts[active], length, start_steps[active], buckets
            )


def _aggregate_occurrences(
    block: Block,
    starts: np.ndarray,
    length: int,
    since: np.ndarray,
    buckets: np.ndarray,
) -> pa.Table:
    """Group occurrences by word ids, building strings only for the distinct phrases."""
    word_id_cols = {
        f"word_{position}": block.numbers[starts + position]
        for position in range(length)
    }
    counts = (
        pa.table({**word_id_cols, "since": since, "bucket": buckets})
        .group_by(list(word_id_cols), use_threads=False)
        .aggregate([("bucket", "min"), ("since", "min"), ([], "count_all")])
        .sort_by("word_0")
    )
    phrases = pc.binary_join_element_wise(
        *(block.words.take(counts[col]) for col in word_id_cols), " "
    )
    columns = [phrases, counts["since_min"], counts["count_all"], counts["bucket_min"]]
    return pa.table(columns, ["phrase", "since", "count", "bucket"])


def _make_counter_merger(
    cycle: ScanConfig, step: int
) -> Callable[[tuple, pa.Table], pa.Table]:
    """Return an ``applyInArrow`` function that merges a step's counts into a bucket's counters."""

    def merge_bucket(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        lang, bucket = (part.as_py() for part in key)
        counters = (
            _deserialize_counters(group["parcel"].to_pylist())
            .group_by("phrase", use_threads=False)
            .aggregate([("since", "min"), ("count", "sum")])
            .rename_columns(["phrase", "since", "count"])
        )
        shards_scanned = step + 1 - counters["since"].to_numpy()
        is_frequent = counters["count"].to_numpy() >= cycle.min_count
        retained = counters.filter(is_frequent | (shards_scanned < cycle.shards))
        active_frequent_phrases = counters["phrase"].filter(
            is_frequent & (shards_scanned <= cycle.shards)
        )
        hashes = _hash_extensible_phrases(
            lang, active_frequent_phrases.combine_chunks(), cycle.max_words
        )
        payload = (
            zstandard.compress(_encode_counter_lines(retained)[0], 1)
            if len(retained)
            else None
        )
        row = {
            "lang": [lang],
            "bucket": [bucket],
            "parcel": pa.array([payload], pa.binary()),
            "slots": [np.concatenate(_hashes_to_slots(hashes, cycle.slots))],
        }
        return pa.table(row)

    return merge_bucket


def _expand_counter_batches(batches: RecordBatches) -> RecordBatches:
    for batch in batches:
        for lang, payload in zip(batch["lang"], batch["parcel"].to_pylist()):
            counters = _deserialize_counters([payload]).rename_columns(
                {"since": "counted_from"}
            )
            yield from counters.add_column(
                0, "lang", pa.repeat(lang, len(counters))
            ).to_batches()


def _serialize_counters(lang: str, counters: pa.Table) -> pa.RecordBatch:
    """Serialize counters, already sorted by ``bucket``, into one compressed row per bucket.

    Most counters are for phrases that occur once. With one row per counter, the shuffle would be
    several times the size of the corpus.
    """
    buffer, offsets = _encode_counter_lines(counters)
    buckets, first_indices = np.unique(counters["bucket"].to_numpy(), return_index=True)
    payloads = map(
        zstandard.ZstdCompressor(1).compress,
        np.split(buffer, offsets[first_indices[1:]]),
    )
    columns = [pa.repeat(lang, len(buckets)), buckets, list(payloads)]
    return pa.record_batch(columns, ["lang", "bucket", "parcel"])


def _encode_counter_lines(counters: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Encode each counter as three text lines and return the bytes and per-counter offsets."""
    fields = (counters[name].cast(pa.string()) for name in ("phrase", "since", "count"))
    return to_byte_buffer(
        pc.binary_join_element_wise(*fields, "", "\n").combine_chunks()
    )


def _deserialize_counters(payloads: list[bytes]) -> pa.Table:
    text = b"".join(map(zstandard.ZstdDecompressor().decompress, payloads))
    lines = pc.split_pattern(pa.array([text], pa.string()), "\n").flatten()[:-1]
    fields = [lines[0::3], lines[1::3].cast(pa.int32()), lines[2::3].cast(pa.int64())]
    return pa.table(fields, ["phrase", "since", "count"])


def _hash_words(lang: str, words: pa.Array) -> np.ndarray:
    hash_word = partial(xxh64_intdigest, seed=xxh64_intdigest(lang.encode()))
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(hash_word, word_bytes), np.uint64, len(words))


def _extend_hashes(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each phrase's polynomial hash by one word."""
    return hashes * _HASH_MULTIPLIER + word_hashes


def _hash_extensible_phrases(
    lang: str, phrases: pa.Array, max_words: int
) -> np.ndarray:
    """Hash the phrases shorter than ``max_words``, using the same scheme as the block scan."""
    word_lists = pc.split_pattern(phrases, " ")
    hashes = [np.zeros(0, np.uint64)]
    for length in range(1, max_words):
        words = word_lists.filter(
            pc.equal(word_lists.value_lengths(), length)
        ).flatten()
        hashes.append(
            reduce(_extend_hashes, _hash_words(lang, words).reshape(-1, length).T)
        )
    return np.concatenate(hashes)


def _hashes_to_slots(hashes: np.ndarray, slots: int) -> list[np.ndarray]:
    """Map each hash to two slot indices, one from each 32-bit half."""
    return [
        half.astype(np.int64) * slots >> 32
        for half in (hashes >> 32, hashes & 0xFFFFFFFF)
    ]
