"""PII detection by bootstrapping from rule-matched identifiers.

Rule matches are the seeds. Each candidate identifier (an instance) is linked to the lexical
context patterns it occurs in across the corpus. The algorithm then alternates between scoring
patterns per PII kind from their instances and scoring instances from their best pattern. Instances
matched by a high-confidence pattern are treated as PII even if no rule covers their format.

Based on Agichtein and Gravano, "Snowball" (2000), and Pantel and Pennacchiotti, "Espresso" (2006).
"""

from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwatch.llm.batches import sliced_udf, text_or_empty
from shelfwatch.llm.columns import unique_column_name
from shelfwatch.llm.identifiers import (
    PII_PREFILTER_PATTERN,
    RULE_KINDS,
    extract_context_patterns,
    find_mentions,
)
from shelfwatch.llm.spans import SPANS_SCHEMA, redact
from shelfwatch.operators.arguments import require_between
from shelfwatch.operators.joins import join_aggregate, with_keys
from shelfwatch.session import checkpoint_table, materialize_and_cleanup

_MENTIONS_SCHEMA = "array<struct<kind: string, start: int, end: int, instance: long, patterns: array<string>>>"


class BootstrapConfig(NamedTuple):
    """Pattern thresholds and iteration limit for bootstrapping.

    A pattern is trusted if it has at least ``min_support`` distinct known instances of a kind and
    a confidence of at least ``min_confidence``. Its confidence is the sum of those instances'
    confidences divided by (its total instance count + 1). Confidence therefore decays with each
    hop from the seeds, which prevents semantic drift, so bootstrapping runs to convergence unless
    ``rounds`` is set.
    """

    rounds: int | None = None
    min_support: int = 3
    min_confidence: float = 0.7


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add a ``spans`` column of the PII found in each full ``text``, sorted by start, then kind.

    Rule matches have the kind ``email``, ``ip``, ``card`` or ``phone``. Identifiers discovered by
    bootstrapping are tagged at every occurrence with the kind ``context``.

    Null or empty texts have no spans, and identical texts get identical spans regardless of id.
    Duplicates do not increase a pattern's support. Only texts that pass the prefilter are shuffled.
    """
    return _with_spans(docs, "spans", config)


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return all documents with PII replaced by tags such as ``[EMAIL]``. Null texts stay null."""
    spans_col = unique_column_name(docs, "_spans")
    annotated_df = _with_spans(docs, spans_col, config)
    return annotated_df.withColumn(
        "text", redact(F.col("text"), F.col(spans_col))
    ).drop(spans_col)


def learn_context_patterns(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each final trusted ``pattern`` with its ``kind`` and ``confidence``, for review."""
    spark = docs.sparkSession
    return materialize_and_cleanup(
        spark, "patterns", lambda: _run_bootstrap(_extract_mentions(docs), config)[0]
    )


def _matches_pii_prefilter() -> Column:
    return F.coalesce(F.col("text").rlike(PII_PREFILTER_PATTERN), F.lit(False))


def _text_key() -> Column:
    return F.unhex(F.sha2("text", 256))


def _with_spans(docs: DataFrame, output_col: str, config: BootstrapConfig) -> DataFrame:
    join_key = unique_column_name(docs, "_text_key")
    # Mentions contain the raw text around each identifier, so their checkpoint must be cleaned up.
    spans_df = materialize_and_cleanup(
        docs.sparkSession, "spans", lambda: _find_spans_by_text(docs, config)
    )
    docs, empty_spans = docs.drop(output_col), F.array().cast(SPANS_SCHEMA)
    keyed_df = docs.filter(_matches_pii_prefilter()).withColumn(join_key, _text_key())
    joined_df = keyed_df.join(spans_df.toDF(join_key, output_col), join_key, "left")
    annotated_df = joined_df.withColumn(
        output_col, F.coalesce(output_col, empty_spans)
    ).drop(join_key)
    return (
        docs.filter(~_matches_pii_prefilter())
        .withColumn(output_col, empty_spans)
        .union(annotated_df)
    )


def _find_spans_by_text(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return ``text_key`` and ``spans`` for each distinct text with at least one span."""
    mentions_df = _extract_mentions(docs)
    _, known_df = _run_bootstrap(mentions_df, config)
    discovered_df = mentions_df.filter(F.isnull("kind")).join(
        known_df, "instance", "left_semi"
    )
    pii_df = mentions_df.dropna(subset="kind").unionByName(
        discovered_df.fillna({"kind": "context"})
    )

    kind_order = F.array_position(F.lit([*RULE_KINDS, "context"]), F.col("kind")).alias(
        "place"
    )
    sorted_spans = F.array_sort(
        F.collect_set(F.struct("start", kind_order, "end", "kind"))
    )
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return pii_df.groupBy("text_key").agg(spans.alias("spans"))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention, with a hashed ``instance``. Non-seeds have a null ``kind``."""
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "instance": pa.int64(),
    }
    list_type = pa.list_(pa.struct(fields | {"patterns": pa.list_(pa.string())}))

    def extract_from_text(text: str) -> list[tuple]:
        return [
            (
                kind or None,
                *span,
                _hash_identifier(text[slice(*span)]),
                extract_context_patterns(text, *span),
            )
            for kind, *span in find_mentions(text)
        ]

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(extract_from_text, texts.to_pylist()), list_type)

    mentions = sliced_udf(scan_batch, _MENTIONS_SCHEMA)(text_or_empty("text"))
    keyed_df = docs.filter(_matches_pii_prefilter()).select(
        _text_key().alias("text_key"), mentions.alias("mentions")
    )
    # With plain inline, the optimizer would add a non-empty filter that evaluates the UDF again.
    exploded_df = keyed_df.select("text_key", F.inline_outer("mentions")).dropna(
        subset="instance"
    )
    return checkpoint_table(exploded_df)


def _hash_identifier(identifier: str) -> int:
    return xxh64_intdigest(identifier.lower().encode()) - (1 << 63)


def _run_bootstrap(
    mentions_df: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and known instances, each with ``kind`` and ``confidence``.

    Each round rescores only the patterns linked to instances updated in the previous round, since
    no other score can have changed.

    Every join reads from shuffles or checkpointed tables and feeds a partial aggregate, so adaptive
    query execution can split the partitions of skewed patterns or instances.
    """
    if config.rounds is not None:
        require_between("rounds", config.rounds, 1, 100)
    edges_df = mentions_df.select(
        "instance", F.explode("patterns").alias("pattern")
    ).distinct()
    edges_df = checkpoint_table(edges_df)
    seeds_df = mentions_df.dropna(subset="kind").withColumn("confidence", F.lit(1.0))
    known_df = checkpoint_table(_merge_by_max_confidence(seeds_df.limit(0), seeds_df))
    for _ in count() if config.rounds is None else range(config.rounds):
        previous_df = known_df
        affected_df = with_keys(
            edges_df, previous_df.filter("is_changed").select("instance")
        ).select("pattern")
        rescored_df = _select_trusted_patterns(
            with_keys(edges_df, affected_df), previous_df, config
        )
        updates_df = join_aggregate(edges_df, rescored_df, ["pattern"], "inner")
        known_df = checkpoint_table(_merge_by_max_confidence(previous_df, updates_df))
        if known_df.filter("is_changed").isEmpty():
            break
    return _select_trusted_patterns(edges_df, previous_df, config), known_df


def _select_trusted_patterns(
    edges_df: DataFrame, known_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    def score_kind(kind: str) -> Column:
        instance_confidence = F.when(F.col("kind") == kind, F.col("confidence"))
        # Round so that floating-point summation order can't move a pattern across the threshold.
        confidence = F.round(F.sum(instance_confidence) / (F.count("*") + 1), 9)
        supported_confidence = F.when(
            F.count(instance_confidence) >= config.min_support, confidence
        )
        return F.struct(
            supported_confidence.alias("confidence"), F.lit(kind).alias("kind")
        )

    by_pattern = edges_df.join(known_df, "instance", "left").groupBy("pattern")
    best_df = by_pattern.agg(
        F.greatest(*map(score_kind, RULE_KINDS)).alias("best")
    ).select("pattern", "best.*")
    return best_df.filter(F.col("confidence") >= config.min_confidence)


def _merge_by_max_confidence(known_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Keep each instance's highest-confidence kind. ``is_changed`` marks new or improved rows."""

    def select_rank(df: DataFrame, is_known: bool) -> DataFrame:
        rank = F.struct("confidence", "kind", F.lit(is_known).alias("is_known"))
        return df.select("instance", rank.alias("rank"))

    combined_df = select_rank(known_df, True).union(select_rank(updates_df, False))
    best_df = combined_df.groupBy("instance").agg(F.max("rank").alias("best"))
    is_changed = (~F.col("best.is_known")).alias("is_changed")
    return best_df.select("instance", "best.kind", "best.confidence", is_changed)
