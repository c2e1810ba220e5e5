import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import phrase_counts, queries
from shelfwatch.llm.collocations import (
    mine_collocations,
    rank_collocations,
    score_phrases,
)
from shelfwatch.llm.phrase_counts import count_phrases
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_matches_sql, table

COUNT_COLUMNS = ("lang", "phrase", "count", "n")
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus(spark, rows):
    return table(spark, rows, lang=pa.string(), text=pa.string())


def make_phrase_counts(spark, total_words, counts):
    rows = [("en", phrase, count, total_words) for phrase, count in counts.items()]
    return table(
        spark,
        rows,
        lang=pa.string(),
        phrase=pa.string(),
        count=pa.int64(),
        n=pa.int64(),
    )


def brute_force_counts(rows, min_count, max_words):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWERCASE_MAP)
        ):
            words = re.findall(r"[^ \t]+", segment)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                ngrams = zip(*(words[offset:] for offset in range(size)))
                counts.update((lang, " ".join(ngram)) for ngram in ngrams)
    return [
        (*key, count, totals[key[0]])
        for key, count in counts.items()
        if count >= min_count
    ]


def test_top_collocations_matches_reference_sql(spark, datasets):
    dataset = str(datasets / "sf0.1")
    result_df = queries.top_collocations(spark, dataset)
    assert_matches_sql(result_df, queries.TOP_COLLOCATIONS_SQL, dataset)


@pytest.mark.parametrize(
    ("shards", "max_slots"), [(1, 10**6), (3, 10**6), (2, 40), (2, 1)]
)
def test_counts_are_exact_across_shard_counts_and_slot_limits(
    spark, monkeypatch, shards, max_slots
):
    monkeypatch.setattr(phrase_counts, "WORDS_PER_BUCKET", 2000)
    rng = random.Random(shards)
    words = ["a"] * 9 + ["B"] * 5 + list("bcdéÉfgh") + ["a,", "c.\n", "\t", "x y", "!"]
    rows = [
        (
            rng.choice(["en", "en", "", "und", None]),
            " ".join(rng.choices(words, k=n % 60)),
        )
        for n in range(200)
    ]
    result_df = count_phrases(make_corpus(spark, rows), 4, 4, shards, max_slots)
    assert_rows(result_df.select(*COUNT_COLUMNS), brute_force_counts(rows, 4, 4))


def test_phrase_counting_starts_once_both_subphrases_are_frequent(spark):
    """Each shard contains 'a b c' ``min_count`` times, but 'x y z' only once."""
    text_col = F.lit("a b c. a b c. a b c. x y z")
    docs = spark.range(3, numPartitions=3).select(
        F.lit("en").alias("lang"), text_col.alias("text")
    )
    result_df = count_phrases(docs, min_count=3, max_words=3, shards=3)
    early_rows = [
        *((word, 0, 9) for word in "abc"),
        ("a b", 1, 9),
        ("b c", 1, 9),
        ("a b c", 2, 9),
    ]
    late_rows = [
        *((word, 0, 3) for word in "xyz"),
        ("x y", 3, 3),
        ("y z", 3, 3),
        ("x y z", 6, 3),
    ]
    assert_rows(
        result_df.select("phrase", "counted_from", "count"), early_rows + late_rows
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2] + [
        ("en", "la " * 500_000),
        ("en", "w" * 10**6),
    ]
    colliding_columns = {
        name: F.lit("mine") for name in ("task", "shard", "phrase", "count", "n")
    }
    result_df = count_phrases(
        make_corpus(spark, rows).withColumns(colliding_columns),
        2,
        max_words=3,
        shards=1,
    )
    assert_rows(result_df.select(*COUNT_COLUMNS), brute_force_counts(rows, 2, 3))


def test_empty_corpus_returns_no_rows(spark):
    assert rank_collocations(mine_collocations(make_corpus(spark, []))).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    n = 10**15 + 7
    count = 10**13 + 1
    left = 3 * 10**13 + 1
    right = 10**14 + 3
    scored_df = score_phrases(
        make_phrase_counts(spark, n, {"a b": count, "a": left, "b": right})
    )
    assert_rows(
        scored_df,
        [("en", "a b", count, left, right, n, 1000 * count * n // (left * right), 1)],
    )


def test_breaks_ties_and_drops_subsumed_phrases(spark):
    counts = {
        "a": 20,
        "b": 40,
        "c": 20,
        "a b": 10,
        "b c": 10,
        "a b c": 10,
        "z": 20,
        "é": 20,
    }
    counts |= {"é b": 11, "z b": 11, "b b": 22, "z b b": 10}
    ranked_df = rank_collocations(
        score_phrases(make_phrase_counts(spark, 100, counts)), limit=4
    )
    assert_rows(
        ranked_df.select("rank", "phrase", "score", "cut"),
        [
            (1, "a b c", 5000, 1),
            (2, "z b b", 2272, 1),
            (3, "b b", 1375, 1),
            (4, "z b", 1375, 1),
        ],
    )
    lower_threshold_df = score_phrases(
        make_phrase_counts(spark, 100, counts), absorbing_percent=90
    )
    assert {row.phrase for row in lower_threshold_df.collect()} == {
        "a b c",
        "z b b",
        "b b",
        "é b",
    }
