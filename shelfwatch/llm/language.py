"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its character n-grams, prefixes, suffixes and membership in each
language's lexicon. Learned transition weights use neighbouring words to disambiguate words shared
by several languages, while still allowing code-switching within a sentence.
"""

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import crf
from shelfwatch.llm.batches import (
    VOCABULARY_SLICE_BYTES,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_bytes,
    split_words,
    streaming_udf,
    sum_segments,
    text_or_empty,
)
from shelfwatch.llm.columns import unique_column_name, with_struct_fields
from shelfwatch.operators.ordering import top_per_group
from shelfwatch.session import checkpoint_table, temporary_scratch

UNDETERMINED = "und"

# The model is broadcast and takes 4 bytes per feature per language, or 0.5 MB per language.
HASH_BITS = 17

NGRAM_ORDERS = (1, 2, 3)
AFFIX_LENGTHS = (3, 4)
LEXICON_WORDS = 500

# Run lengths, in words, used to splice passages into code-switched training examples.
LANGUAGE_SWITCH_INTERVALS = (3, 6, 12, 25, 50)

# Size limit for each labelling batch, measured as text bytes times languages.
_LABELLING_MEMORY_BUDGET = 24 << 20
# Maximum cells (words times languages) in an emission or marginal array for a text over that limit.
_BLOCK_CELLS = 1 << 22
_FEATURE_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_PREDICTION_SCHEMA = (
    "lang_pred string, score double,"
    " lang_runs array<struct<lang: string, first_word: long, last_word: long>>"
)


class LanguageModel(NamedTuple):
    """Language labels, their frequent-word lexicons, and the CRF weights and transitions."""

    languages: list[str]
    lexicons: list[list[str]]
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 300,
    passage_chars: int = 1000,
    max_languages: int = 1000,
) -> LanguageModel:
    """Train on documents with a non-null ``lang`` and at least one letter in ``text``.

    Samples at most ``docs_per_language`` distinct texts per language and one passage of
    ``passage_chars`` characters per text, both selected by the text's hash. Training memory scales
    with sampled words times languages, so use a smaller sample when there are many languages.
    Returns an empty model if no documents qualify.

    ``max_languages`` bounds the size of the broadcast model; exceeding it raises ``ValueError``.
    """
    with temporary_scratch(docs.sparkSession, "sample"):
        sample = _sample_passages(docs, docs_per_language, passage_chars, max_languages)
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], [], np.zeros(0), np.zeros(0))
    words, word_ids, offsets, _ = _split_normalized_words(
        sample["passage"].combine_chunks()
    )
    labels = (
        pc.index_in(sample["lang"], pa.array(languages))
        .to_numpy()
        .repeat(np.diff(offsets))
    )
    lexicons = []
    for label in range(len(languages)):
        counts = np.bincount(word_ids[labels == label])
        top_word_ids = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        lexicons.append(words.take(top_word_ids[counts[top_word_ids] > 2]).to_pylist())
    num_labels = len(languages)
    prior = np.zeros(((1 << HASH_BITS) + num_labels, num_labels), np.float32), np.zeros(
        (num_labels, num_labels)
    )
    examples = crf.Examples(word_ids, labels, offsets).spliced(
        LANGUAGE_SWITCH_INTERVALS, runs_per_sequence=4
    )
    return LanguageModel(
        languages,
        lexicons,
        *crf.fit(_extract_features(words, lexicons), examples, prior),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_runs`` columns computed from the full ``text``.

    The prediction is the language with the highest sum of word marginals, with ties broken by
    name. The score is that language's share of the words, from 0 to 1. Runs are contiguous spans
    of one language, given as zero-based positions of whitespace-separated words. Words without
    letters are not labelled individually.

    Null texts and texts without letters get ``und``, a score of 0 and no runs, as do all texts if
    the model is empty. Long texts are labelled exactly, in blocks to bound memory use. Reads only
    the ``text`` column and does not shuffle.
    """
    return with_struct_fields(
        docs, _make_prediction_udf(docs, model)(text_or_empty("text"))
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``min_score``, and set ``lang`` to it.

    With an empty model, only texts without letters are dropped and ``lang`` is left unchanged.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction_col = unique_column_name(docs, "_prediction")
    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it for both filter and label.
    predict_udf = _make_prediction_udf(docs, model).asNondeterministic()
    lang = F.col(prediction_col)["lang_pred"]
    score = F.col(prediction_col)["score"]
    predicted_df = docs.withColumn(prediction_col, predict_udf(text_or_empty("text")))
    filtered_df = predicted_df.filter((lang != UNDETERMINED) & (score >= min_score))
    return filtered_df.withColumn("lang", lang).drop(prediction_col)


def _sample_passages(
    docs: DataFrame, docs_per_language: int, passage_chars: int, max_languages: int
) -> pa.Table:
    labelled_df = docs.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    text_hash = F.xxhash64("text")
    start = F.pmod(
        text_hash, F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1
    ).cast("int")
    passage = F.substring(text_or_empty("text"), start + 1, passage_chars)
    hashes_df = checkpoint_table(
        labelled_df.select("lang", text_hash.alias("draw")).distinct()
    )
    counts = dict(hashes_df.groupBy("lang").count().take(max_languages + 1))
    if len(counts) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} values of lang")
    # Downsample each language to about twice its quota first, so no task has to rank all its texts.
    strides = F.lit(
        [max(1, count // (2 * docs_per_language)) for count in counts.values()]
    )
    stride_by_lang = F.map_from_arrays(F.lit(list(counts)), strides).cast(
        "map<string, long>"
    )
    downsampled_df = hashes_df.filter(
        F.col("draw") % stride_by_lang[F.col("lang")] == 0
    )
    sample_keys_df = top_per_group(
        downsampled_df, ["lang"], [F.col("draw")], docs_per_language
    )
    passages_df = (
        labelled_df.select("lang", text_hash.alias("draw"), "text")
        .join(F.broadcast(sample_keys_df), ["lang", "draw"], "left_semi")
        .groupBy("lang", "draw")
        .agg(F.min(passage).alias("passage"))
    )
    return passages_df.toArrow().sort_by([("lang", "ascending"), ("draw", "ascending")])


def _make_prediction_udf(
    docs: DataFrame, model: LanguageModel
) -> Callable[[Column], Column]:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from _predict_languages(texts, LanguageModel(*broadcast_model.value))

    slice_bytes = VOCABULARY_SLICE_BYTES * 16 // max(16, len(model.languages))
    return streaming_udf(predict, _PREDICTION_SCHEMA, slice_bytes)


def _predict_languages(texts: pa.Array, model: LanguageModel) -> Iterator[pa.Array]:
    """Run CRF inference on the texts in batches, yielding a prediction array for each batch."""
    words, word_ids, offsets, positions = _split_normalized_words(texts)
    if not model.languages:
        offsets = np.zeros_like(offsets)
    names = pa.array([*model.languages, UNDETERMINED])
    scorer = _make_emission_scorer(words, model)
    for rows in slice_by_bytes(
        texts, _LABELLING_MEMORY_BUDGET // max(1, len(model.languages))
    ):
        word_slice = slice(offsets[rows.start], offsets[rows.stop])
        batch_offsets = offsets[rows.start : rows.stop + 1] - word_slice.start
        marginal_sums, labels = _label_words(
            scorer, word_ids[word_slice], batch_offsets, model.transitions
        )
        shares = marginal_sums / np.maximum(np.diff(batch_offsets), 1)[:, None]
        best_labels = np.where(
            np.diff(batch_offsets) > 0, shares.argmax(axis=1), len(names) - 1
        )
        runs = _build_language_runs(labels, batch_offsets, positions[word_slice], names)
        fields = [names.take(best_labels), shares.max(axis=1).clip(0, 1).round(4), runs]
        yield pa.StructArray.from_arrays(fields, ["lang_pred", "score", "lang_runs"])


def _make_emission_scorer(
    words: pa.Array, model: LanguageModel
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping word IDs to emission scores, cached if the full table fits."""

    def score_words(vocab: pa.Array) -> np.ndarray:
        batches = (
            _extract_features(vocab[rows], model.lexicons)
            for rows in slice_by_bytes(vocab, _FEATURE_BYTES)
        )
        return np.concatenate([features.scores(model.weights) for features in batches])

    get_emission_table = cache(lambda: score_words(words))

    def get_emissions(word_ids: np.ndarray) -> np.ndarray:
        if len(words) * len(model.languages) <= _BLOCK_CELLS:
            return get_emission_table().take(word_ids, axis=0)
        unique_ids, inverse = np.unique(word_ids, return_inverse=True)
        return score_words(words.take(unique_ids)).take(inverse, axis=0)

    return get_emissions


def _label_words(
    scorer: Callable, word_ids: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the summed marginals for each text and the most likely label for each word."""
    if not len(word_ids):
        return np.zeros((len(offsets) - 1, 1)), word_ids
    if len(offsets) > 2:
        marginals = crf.SequenceBatch(offsets).marginals(scorer(word_ids), transitions)
        return sum_segments(marginals, offsets, np.float64), marginals.argmax(axis=1)
    marginal_sums = np.zeros((1, len(transitions)))
    labels = np.empty_like(word_ids)
    blocks = crf.blockwise_marginals(
        lambda rows: scorer(word_ids[rows]),
        len(word_ids),
        _BLOCK_CELLS // len(transitions),
        transitions,
    )
    for rows, marginals in blocks:
        marginal_sums += marginals.sum(axis=0, dtype=np.float64)
        labels[rows] = marginals.argmax(axis=1)
    return marginal_sums, labels


def _build_language_runs(
    labels: np.ndarray, offsets: np.ndarray, positions: np.ndarray, names: pa.Array
) -> pa.Array:
    run_offsets = np.union1d(offsets, np.flatnonzero(labels[1:] != labels[:-1]) + 1)
    run_starts = run_offsets[:-1]
    run_ends = run_offsets[1:] - 1
    fields = [
        names.take(labels[run_starts]),
        *(positions[idx].astype(int) for idx in (run_starts, run_ends)),
    ]
    runs = pa.StructArray.from_arrays(fields, ["lang", "first_word", "last_word"])
    return pa.ListArray.from_arrays(np.searchsorted(run_offsets, offsets), runs)


def _split_normalized_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Like ``split_words``, but normalize words to lowercase letters and also return their positions."""
    raw_words, raw_ids, offsets = split_words(texts)
    letters_only = pc.replace_substring_regex(raw_words, r"^\PL+|[^\pL\pM]+", "")
    words = pc.utf8_lower(letters_only).dictionary_encode()
    word_ids = words.indices.to_numpy()[raw_ids]
    positions = np.arange(len(word_ids), dtype=np.int32)
    positions -= offsets[:-1].astype(np.int32).repeat(np.diff(offsets))
    empty_indices = np.flatnonzero(word_ids == words.dictionary.index("").as_py())
    offsets = offsets - np.searchsorted(empty_indices, offsets)
    return (
        words.dictionary,
        np.delete(word_ids, empty_indices),
        offsets,
        np.delete(positions, empty_indices),
    )


def _extract_features(words: pa.Array, lexicons: list[list[str]]) -> crf.SparseFeatures:
    """Extract hashed n-gram, hashed affix and lexicon membership features for each word.

    Words are padded with a space on both sides, so the n-grams already cover short affixes.
    """
    padded = f" {'  '.join(words.to_pylist())} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    char_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    char_word_ids = offsets_to_segment_ids(char_offsets)
    char_positions = np.arange(char_offsets[-1]) - char_offsets[char_word_ids]
    chars_remaining = np.diff(char_offsets)[char_word_ids] - char_positions

    feature_chunks = []
    word_id_chunks = []
    hashes = np.ones(len(code_points), np.uint32)
    for order in range(1, max(*NGRAM_ORDERS, max(AFFIX_LENGTHS) + 1) + 1):
        hashes = (
            hashes ^ hashes >> 15 ^ np.roll(code_points, 1 - order)
        ) * _HASH_MULTIPLIER
        mask = chars_remaining >= order
        if order not in NGRAM_ORDERS:
            mask &= (order - 1 in AFFIX_LENGTHS) & (
                (char_positions == 0) | (chars_remaining == order)
            )
        starts = np.flatnonzero(mask)
        feature_chunks.append(hashes[starts] >> 32 - HASH_BITS)
        word_id_chunks.append(char_word_ids[starts])
    for label, lexicon in enumerate(lexicons):
        matched_ids = pc.indices_nonzero(
            pc.is_in(words, pa.array(lexicon, words.type))
        ).to_numpy()
        feature_chunks.append(
            np.full(len(matched_ids), (1 << HASH_BITS) + label, np.uint32)
        )
        word_id_chunks.append(matched_ids.astype(char_word_ids.dtype))
    word_ids = np.concatenate(word_id_chunks)
    feature_ids = np.concatenate(feature_chunks)[np.argsort(word_ids, kind="stable")]
    return crf.SparseFeatures(
        feature_ids, lengths_to_offsets(np.bincount(word_ids, minlength=len(words)))
    )
