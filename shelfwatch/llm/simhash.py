"""Near-duplicate detection using SimHash and exact search over Gray-order indexes.

Fingerprints are deduplicated before the search, then distributed across shards of bounded size so
that every near-duplicate pair shares at least one shard. Each shard searches its own
:class:`~shelfwatch.llm.gray_index.GrayIndex` and emits at most one edge per member rather than all
matching pairs. The edges from all shards are then merged into connected components.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwatch.llm.batches import sliced_udf, text_or_empty
from shelfwatch.llm.columns import unique_column_name
from shelfwatch.llm.gray_index import GrayIndex
from shelfwatch.operators.arguments import require_between
from shelfwatch.operators.graphs import connected_components
from shelfwatch.operators.joins import join_aggregate
from shelfwatch.operators.ordering import top_per_group
from shelfwatch.session import checkpoint_table, materialize_and_cleanup

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Shards with more than SHARD_SIZE distinct fingerprints are split by masks of up to SPLIT_BITS bits.
SHARD_SIZE = 50_000
SPLIT_BITS = 9

_SHARD_KEY_COLUMNS = ["mask", "pattern"]


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a ``bigint``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, including duplicates. Text shorter than a shingle is
    treated as a single shingle. Null text or text without words has fingerprint 0.
    """

    def hash_text(content: bytes) -> int:
        words = content.lower().split()
        shifted = (words[start:] for start in range(min(shingle_words, len(words))))
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(hash_text, texts.to_pylist()), pa.int64())

    return sliced_udf(hash_batch, "long")(text_or_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Rows are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. Matching depends only on the text, not the id, and null and empty texts get no
    special treatment. ``component_id`` is the smallest ``doc_id`` in the connected component, and
    is null only if all of the component's ids are null. Other columns are ignored.
    """
    hashed_df = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    hashed_df = checkpoint_table(hashed_df)
    groups_df = _group_by_fingerprint(hashed_df, F.col("doc_id"), max_distance)
    component_ids_df = groups_df.groupBy("component").agg(
        F.min("least").alias("component_id")
    )
    labeled_df = join_aggregate(groups_df, component_ids_df, ["component"], "inner")
    return hashed_df.join(labeled_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`near_duplicate_groups` group.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by text hash.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "_key")
    rank_col = unique_column_name(docs, "_place")
    # Use a single string key so that the join can reuse the partitioning from deduplication.
    keyed_df = docs.withColumn(key_col, F.concat_ws(":", "doc_id", F.xxhash64("text")))
    hashed_df = keyed_df.select(
        "doc_id", key_col, simhash("text", shingle_words).alias("fingerprint")
    )
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", key_col)
    groups_df = _group_by_fingerprint(hashed_df, order, max_distance)
    retained_keys_df = (
        groups_df.groupBy("component")
        .agg(F.min("least")[key_col].alias(key_col))
        .select(key_col)
    )
    deduplicated_df = top_per_group(keyed_df, [key_col], [F.col("doc_id")], 1, rank_col)
    return deduplicated_df.join(retained_keys_df, key_col).drop(key_col, rank_col)


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Build a sparse edge list between distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of near-duplicate pairs. By the
    pigeonhole principle, two near-duplicates match under at least one of ``max_distance + 1``
    disjoint masks, so a shard can be split by each mask's bits without losing an edge. Oversized
    shards are split again on other bits until none exceeds ``shard_size``.
    """
    require_between("max_distance", max_distance, 0, 7)
    require_between("shard_size", shard_size, 2 << max_distance, 1 << 24)

    @F.arrow_udf("array<long>")
    def build_split_masks(varying_bits: pa.Array) -> pa.Array:
        masks = [
            _build_disjoint_masks(bits, max_distance + 1)
            for bits in varying_bits.to_pylist()
        ]
        return pa.array(masks, pa.list_(pa.int64()))

    pending_df = fingerprints.withColumns(
        {
            "mask": F.lit(0).cast("long"),
            "splits": F.lit(_build_disjoint_masks(~0, max_distance + 1)),
        }
    )
    completed_dfs = []
    while True:
        sharded_df = _split(pending_df)
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        shards_df = sharded_df.groupBy(*_SHARD_KEY_COLUMNS).agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        splits = build_split_masks("varying").alias("splits")
        oversized_df = checkpoint_table(
            shards_df.filter(F.col("size") > shard_size).select(
                *_SHARD_KEY_COLUMNS, splits
            )
        )
        if oversized_df.isEmpty():
            completed_dfs.append(sharded_df)
            break
        flagged_df = checkpoint_table(
            sharded_df.join(oversized_df, _SHARD_KEY_COLUMNS, "left")
        )
        completed_dfs.append(flagged_df.filter(F.isnull("splits")).drop("splits"))
        pending_df = flagged_df.filter(F.isnotnull("splits"))
    return reduce(
        DataFrame.union, (_link_within_shards(df, max_distance) for df in completed_dfs)
    )


def _group_by_fingerprint(
    hashed_df: DataFrame, order: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint``, its minimum ``order`` (``least``) and ``component``."""

    def build_groups() -> DataFrame:
        distinct_df = checkpoint_table(
            hashed_df.groupBy("fingerprint").agg(F.min(order).alias("least"))
        )
        components_df = connected_components(
            build_fingerprint_edges(distinct_df, max_distance)
        )
        joined_df = distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        return joined_df.withColumn("component", F.coalesce("component", "fingerprint"))

    return materialize_and_cleanup(hashed_df.sparkSession, "groups", build_groups)


def _build_disjoint_masks(varying_bits: int, num_masks: int) -> list[int]:
    """Build disjoint signed masks, each with up to ``SPLIT_BITS`` bits of ``varying_bits``."""
    bits = np.int64(1) << np.arange(64)
    selected_bits = bits[bits & varying_bits != 0][: num_masks * SPLIT_BITS]
    return [
        int(np.bitwise_or.reduce(selected_bits[i::num_masks])) for i in range(num_masks)
    ]


def _split(pending_df: DataFrame) -> DataFrame:
    """Assign each fingerprint to one sub-shard per mask in its ``splits``."""
    mask = F.col("mask").bitwiseOR(F.col("split"))
    return pending_df.select(
        "mask", "fingerprint", F.explode("splits").alias("split")
    ).select(
        mask.alias("mask"),
        mask.bitwiseAND(F.col("fingerprint")).alias("pattern"),
        "fingerprint",
    )


def _link_within_shards(sharded_df: DataFrame, max_distance: int) -> DataFrame:
    """Emit an edge from each non-root member of a shard to its group's root (first member)."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["members"]):
            index = GrayIndex(shard.values.to_numpy().view(np.uint64))
            members = index.members.view(np.int64)
            roots = members[index.groups(max_distance)]
            if (has_edge := roots != members).any():
                yield pa.record_batch(
                    {"member": members[has_edge], "root": roots[has_edge]}
                )

    shards_df = sharded_df.groupBy(*_SHARD_KEY_COLUMNS).agg(
        F.collect_set("fingerprint").alias("members")
    )
    shards_df = shards_df.filter(F.size("members") > 1).select("members")
    return shards_df.mapInArrow(find_edges, "member long, root long")
