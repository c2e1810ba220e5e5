"""Quality filtering by labelling each line as content or boilerplate.

A linear-chain conditional random field (CRF) scores lines on surface features, and Viterbi decoding
finds the best label sequence for the whole text. A short line is therefore labelled content between
paragraphs but boilerplate inside a menu. A document is kept if its content share is high enough.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import crf
from shelfwatch.llm.batches import (
    matches_regex,
    lengths_to_offsets,
    sliced_udf,
    sum_segments,
    text_or_empty,
)
from shelfwatch.llm.columns import with_struct_fields
from shelfwatch.llm.line_counts import LineStats, compute_line_stats

CONTENT, BOILERPLATE = 0, 1

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5

# Lines of up to NOTICE_WORDS words that match the pattern are legal notices or navigation text.
NOTICE_WORDS = 30
_LEGAL_NOTICE_PATTERN = (
    r"(?i)©|copyright|all rights reserved|licensed under|public license|privacy policy|cookies"
    r"|terms of (use|service)|subscribe|newsletter|sign (in|up)|log ?in|click here|read more"
    r"|share (on|this)|follow us|skip to|back to top|advertisement|enable javascript"
)
_SENTENCE_END_PATTERN = r"""[.!?…。！？।؟።]["'”’»)]*$"""


class _LineMetric(NamedTuple):
    """A per-line metric, the bin edges that discretize it, and each bin's prior log-odds."""

    of: Callable[[LineStats], np.ndarray]
    bounds: tuple[float, ...]
    boilerplate_odds: tuple[float, ...]


def _is_legal_notice(lines: LineStats) -> np.ndarray:
    is_short = lines.words <= NOTICE_WORDS
    return matches_regex(pc.if_else(is_short, lines.texts, ""), _LEGAL_NOTICE_PATTERN)


def _ends_sentence(lines: LineStats) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines.texts), -4)
    return matches_regex(suffixes, _SENTENCE_END_PATTERN)


def _count_prose_words(lines: LineStats) -> np.ndarray:
    """Count non-repeated words in prose lines. A high count outweighs neighbouring labels."""
    non_prose_chars = lines.digits + lines.capitals + lines.punctuation
    is_prose = (10 * lines.symbols < lines.words) & (
        4 * non_prose_chars < lines.word_chars
    )
    return is_prose * (lines.words - lines.repeat_words)


_LINE_METRICS = (
    _LineMetric(_count_prose_words, (NOTICE_WORDS, 60), (0, -3, -6)),
    _LineMetric(lambda lines: lines.words, (3, 8, 20, 50), (0.5, 0, -0.5, -1, -1.5)),
    _LineMetric(lambda lines: lines.word_chars / lines.words, (2, 15), (2, 0, 2)),
    _LineMetric(
        lambda lines: lines.symbols / lines.words, (0, 0.1, 0.25), (0, 0, 1, 5)
    ),
    _LineMetric(lambda lines: lines.digits / lines.word_chars, (0.2, 0.5), (0, 1, 4)),
    _LineMetric(
        lambda lines: lines.capitals / lines.word_chars, (0.15, 0.5), (0, 0.5, 4)
    ),
    _LineMetric(
        lambda lines: lines.punctuation / lines.word_chars, (0.15, 0.35), (0, 0.5, 2)
    ),
    _LineMetric(lambda lines: lines.repeat_words / lines.words, (0.5,), (0, 1)),
    _LineMetric(lambda lines: lines.is_duplicate, (0,), (0, 4)),
    _LineMetric(_ends_sentence, (0,), (0.5, -1.5)),
    _LineMetric(_is_legal_notice, (0,), (0, 5)),
)

_QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, content_share double, line_is_content array<boolean>, kept boolean"
)


class LineModel(NamedTuple):
    """The CRF's feature weights and transition scores (a few dozen parameters in total)."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def prior(cls) -> "LineModel":
        """Return the untrained model built from the metrics' prior log-odds."""
        log_odds = np.concatenate([metric.boilerplate_odds for metric in _LINE_METRICS])
        return cls(np.column_stack([-log_odds, log_odds]) / 2, np.eye(2))


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_docs: int = 2000, passage_chars: int = 4000
) -> LineModel:
    """Train the CRF on documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    The training sample is limited to the ``max_docs`` labelled ids with the lowest hash, with one
    passage of ``passage_chars`` characters from each. All lines of low-quality documents are
    labelled boilerplate, as are notices and duplicate lines in high-quality ones. Documents too
    short to pass the filter give no line-level signal and are excluded. An id with conflicting
    labels is treated as low quality. Returns the prior if there are no training examples.
    """
    sample = _sample_passages(docs, labels, max_docs, passage_chars)
    passages = sample["passage"].combine_chunks()
    lines = compute_line_stats(passages)
    has_min_words = sum_segments(lines.words, lines.offsets) >= MIN_WORDS
    if not has_min_words.any():
        return LineModel.prior()
    lines = compute_line_stats(passages.filter(has_min_words))
    in_low_quality_doc = (sample["quality"].to_numpy()[has_min_words] == 0).repeat(
        np.diff(lines.offsets)
    )
    is_boilerplate = in_low_quality_doc | lines.is_duplicate | _is_legal_notice(lines)
    line_labels = np.where(is_boilerplate, BOILERPLATE, CONTENT)
    examples = crf.Examples(np.arange(len(line_labels)), line_labels, lines.offsets)
    spliced_examples = examples.spliced(run_lengths=(1, 2, 4), runs_per_sequence=8)
    return LineModel(
        *crf.fit(
            _extract_features(lines), spliced_examples, LineModel.prior(), penalty=20.0
        )
    )


def evaluate_quality(
    docs: DataFrame, model: LineModel, min_content_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Add quality metrics, per-line labels and a ``kept`` flag, computed over each full ``text``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``. ``base_failed`` is true if the text has fewer than ``MIN_WORDS`` words or
    more than half of its words are in repeated windows. ``line_is_content`` has one entry per line
    that contains a word, and ``content_share`` is the fraction of word characters in content lines.
    ``kept`` is true if ``base_failed`` is false and the share is at least ``min_content_share``.

    A null or empty text has no words and a share of 0, and fails. No shuffle is required.
    """
    return with_struct_fields(docs, _quality_result_column(model, min_content_share))


def filter_by_quality(
    docs: DataFrame, model: LineModel, min_content_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Return the documents that :func:`evaluate_quality` marks as ``kept``, unchanged."""
    return docs.filter(_quality_result_column(model, min_content_share)["kept"])


def _sample_passages(
    docs: DataFrame, labels: DataFrame, max_docs: int, passage_chars: int
) -> pa.Table:
    id_hash = F.xxhash64("doc_id")
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    sampled_labels_df = (
        labels_by_doc.agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(id_hash)
        .limit(max_docs)
    )
    start = F.pmod(
        id_hash, F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1
    ).cast("int")
    passage = F.substring(text_or_empty("text"), start + 1, passage_chars)
    sample_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    passages_df = sample_df.groupBy("doc_id", "quality").agg(
        F.min(passage).alias("passage")
    )
    return passages_df.toArrow().sort_by("doc_id")


def _extract_features(lines: LineStats) -> crf.SparseFeatures:
    base_indices = lengths_to_offsets(
        [len(metric.boilerplate_odds) for metric in _LINE_METRICS]
    )
    feature_indices = [
        base_index + np.searchsorted(metric.bounds, metric.of(lines))
        for base_index, metric in zip(base_indices, _LINE_METRICS)
    ]
    offsets = np.arange(len(lines.words) + 1) * len(_LINE_METRICS)
    return crf.SparseFeatures(np.column_stack(feature_indices).ravel(), offsets)


def _quality_result_column(model: LineModel, min_content_share: float) -> Column:
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        lines = compute_line_stats(texts)
        emissions = _extract_features(lines).scores(model.weights.astype(np.float64))
        is_content = (
            crf.SequenceBatch(lines.offsets).viterbi(emissions, model.transitions)
            == CONTENT
        )

        def sum_per_doc(counts: np.ndarray) -> np.ndarray:
            return sum_segments(counts, lines.offsets)

        n_words, n_repeat_words, word_chars = map(
            sum_per_doc, (lines.words, lines.repeat_words, lines.word_chars)
        )
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        content_share = sum_per_doc(lines.word_chars * is_content) / np.maximum(
            word_chars, 1
        )
        fields = {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": sum_per_doc(lines.symbols),
            "n_dup_lines": sum_per_doc(lines.is_duplicate),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "content_share": content_share,
            "line_is_content": pa.ListArray.from_arrays(lines.offsets, is_content),
            "kept": ~base_failed & (content_share >= min_content_share),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return sliced_udf(evaluate_batch, _QUALITY_RESULT_SCHEMA)(text_or_empty("text"))
