import tracemalloc
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import language, queries
from tests.llm.corpus import SYLLABLES, column, make_documents, generate_text, table


def make_labelled_documents(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return table(
        spark, rows_with_ids, doc_id=pa.int64(), text=pa.string(), lang=pa.string()
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where all languages share 'hub' and one is far below the sample size."""
    doc_counts = {"north": 200, "south": 40, "east": 8}
    rows = [
        (f"{generate_text(20, n, lang)} hub {generate_text(20, -n, lang)}", lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [
        (None, "void"),
        ("12 34", "void"),
        (generate_text(20, 0), None),
        *[rows[0]] * 300,
    ]
    return language.fit_language_model(
        make_labelled_documents(spark, rows), docs_per_language=20
    )


def test_predicts_language_of_unseen_texts(spark, model):
    cases = [
        (generate_text(num_words, 999, lang), lang)
        for lang in SYLLABLES
        for num_words in (2, 30, 30_000)
    ]
    docs = make_labelled_documents(
        spark, [(text, "wrong") for text, _ in cases]
    ).withColumn("score", F.lit("x"))
    rows = sorted(language.identify_languages(docs, model).collect())
    assert model.languages == sorted(SYLLABLES)
    assert [row.lang_pred for row in rows] == [lang for _, lang in cases]
    assert all(0.9 < row.score <= 1 for row in rows)


def test_detects_language_switches_and_labels_shared_words_from_context(spark, model):
    parts = [
        generate_text(5, 1),
        "hub",
        generate_text(4, 2),
        "- 42",
        generate_text(15, 1, "south"),
        "hub",
    ]
    docs = make_documents(spark, [" ".join([*parts, generate_text(14, 2, "south")])])
    (row,) = language.identify_languages(docs, model).collect()
    assert list(map(tuple, row.lang_runs)) == [("north", 0, 9), ("south", 12, 41)]
    assert (row.lang_pred, row.score) == ("south", pytest.approx(0.75, abs=0.02))


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = make_documents(spark, [None, "", " \n", "12 + 3 = ²", "́", "ጤና", "1a", "1a"])
    rows = sorted(language.identify_languages(docs, model).collect())
    assert [row[2:] for row in rows[:5]] == [("und", 0.0, [])] * 5
    assert (
        all(row.lang_pred in SYLLABLES for row in rows[5:])
        and rows[6][1:] == rows[7][1:]
    )


def test_filter_relabels_and_drops_texts_without_dominant_language(spark, model):
    mixed_text = " ".join(generate_text(20, 5, lang) for lang in SYLLABLES)
    docs = make_labelled_documents(
        spark,
        [(generate_text(30, 5, "east"), None), (mixed_text, "north"), (None, "north")],
    )
    filtered_df = language.filter_by_language_score(docs, model)
    assert list(map(tuple, filtered_df.collect())) == [
        (0, generate_text(30, 5, "east"), "east")
    ]


def test_model_fit_without_labels_predicts_undetermined(spark):
    docs = make_labelled_documents(spark, [("words", None), ("1", None)])
    model = language.fit_language_model(docs)
    assert column(language.identify_languages(docs, model), "lang_pred") == [
        "und",
        "und",
    ]
    assert column(language.filter_by_language_score(docs, model), "text") == ["words"]


def test_empty_input_returns_no_rows(spark, model):
    assert language.identify_languages(make_documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_dataset(spark, dataset, given):
    rows = queries.predicted_languages(spark, dataset).collect()
    held_out = [row for row in rows if zlib.crc32(str(row.doc_id).encode()) % 3 == 1]
    assert len(rows) == len(given) and held_out == [row for row in rows if row.held_out]
    num_correct = sum(row.lang_pred == given[row.doc_id]["lang"] for row in held_out)
    assert num_correct >= 0.97 * len(held_out)


def random_model(languages):
    rng = np.random.default_rng(1)
    size = len(languages)
    weights = (
        rng.standard_normal(((1 << language.HASH_BITS) + size, size), np.float32) / 4
    )
    return language.LanguageModel(
        languages, [[]] * size, weights, 2 * np.eye(size, dtype="f4")
    )


def predict_languages(model, *texts):
    return pa.concat_arrays(
        list(language._predict_languages(pa.array(texts), model))
    ).to_pylist()


@pytest.mark.parametrize("block_cells", [1 << 22, 6])
def test_prediction_matches_brute_force_marginals(monkeypatch, block_cells):
    monkeypatch.setattr(language, "_BLOCK_CELLS", block_cells)
    model = random_model(["a", "b", "c"])
    words = ["kato", "mela", "zhvy", "kato", "ó", "ovik"]
    emissions = language._extract_features(pa.array(words), model.lexicons).scores(
        model.weights
    )
    label_mass = np.zeros(3)
    for labels in product(range(3), repeat=len(words)):
        transition_score = sum(model.transitions[pair] for pair in pairwise(labels))
        label_mass += np.exp(
            emissions[range(6), labels].sum() + transition_score
        ) * np.bincount(labels, minlength=3)
    (prediction,) = predict_languages(model, " ".join(words).title())
    assert prediction["lang_pred"] == model.languages[label_mass.argmax()]
    assert prediction["score"] == pytest.approx(
        label_mass.max() / label_mass.sum(), abs=1e-4
    )


def test_ties_are_broken_alphabetically():
    model = random_model(["a", "b"])
    (prediction,) = predict_languages(
        model._replace(weights=0 * model.weights), "any two"
    )
    assert (prediction["lang_pred"], prediction["score"]) == ("a", 0.5)


@pytest.mark.parametrize("separator", [" ", ""])
def test_memory_is_bounded_for_long_text_with_many_languages(monkeypatch, separator):
    """Without block-wise processing, either text would need several arrays of 40 MB or more."""
    monkeypatch.setattr(language, "_BLOCK_CELLS", 1 << 18)
    model = random_model([f"l{n}" for n in range(176)])
    text = generate_text(60_000, 1)
    tracemalloc.start()
    (prediction,) = predict_languages(model, text.replace(" ", separator))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 60 << 20 and prediction["lang_runs"][-1]["last_word"] == (
        59_999 if separator else 0
    )


def test_supports_hundreds_of_languages_up_to_max_languages(spark):
    rows = [(chr(0x4E00 + n) * 3, f"l{n:03}") for n in range(201)]
    docs = make_labelled_documents(spark, rows)
    predictions_df = language.identify_languages(
        docs, language.fit_language_model(docs)
    )
    assert column(predictions_df, "lang_pred") == [label for _, label in rows]
    with pytest.raises(ValueError, match="more than 200"):
        language.fit_language_model(docs, max_languages=200)
