"""Detect, redact and report text spans.

A span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.batches import text_or_empty

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

Span = tuple[str, int, int]


class DetectionRule(NamedTuple):
    """Detects a span kind as the leftmost, non-overlapping regex matches that pass ``accepts``."""

    kind: str
    pattern: re.Pattern[str]
    accepts: Callable[[re.Match[str]], object] = bool


def find_rule_spans(text: str, rules: Iterable[DetectionRule]) -> Iterator[Span]:
    """Yield each rule's spans in rule order. Rejected matches are not retried as shorter ones."""
    for kind, pattern, accepts in rules:
        for match in filter(accepts, pattern.finditer(text)):
            yield kind, *match.span()


def filter_uncovered_spans(
    spans: Iterable[Span], covering_spans: Iterable[Span], text_length: int
) -> list[Span]:
    """Return the ``spans`` with at least one character outside all ``covering_spans``."""
    covered = bytearray(text_length)
    for _, start, end in covering_spans:
        covered[start:end] = b"\1" * (end - start)
    return [span for span in spans if covered.find(0, span[1], span[2]) >= 0]


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``, merging overlaps. Spans must be sorted by start."""

    def redact_text(text: str, spans: list[dict]) -> str:
        parts, position = [], 0
        for span in spans:
            if span["start"] >= position:
                parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
            position = max(position, span["end"])
        return "".join([*parts, text[position:]])

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            (redact_text(t.as_py(), s.as_py()) for t, s in zip(texts, spans)),
            pa.string(),
        )

    # Only send texts that need redaction to the Python worker.
    has_spans = F.size(spans) > 0
    return F.when(
        has_spans, redact_batch(text_or_empty(F.when(has_spans, text)), spans)
    ).otherwise(text)


def span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Build one audit record per document without exposing any matched text.

    Each record has an ``n_<kind>`` count for each of ``kinds``, a ``base_sha256`` digest of the
    spans of those kinds, and all ``spans`` serialized as comma-separated ``kind:start:end`` values.
    """

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
