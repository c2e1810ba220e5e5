import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwatch.llm import quality, queries
from shelfwatch.llm.batches import sum_segments
from shelfwatch.llm.line_counts import compute_line_stats
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    generate_text,
    table,
)

PRIOR_MODEL = quality.LineModel.prior()
MENU_TEXT = "Home | Shop | About us\nPrivacy policy\nOffers\nSign in\nFollow us # # #"


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def counts_of(row):
    return {name: row[name] for name in brute_force.word_counts("")}


@settings(deadline=None, max_examples=300)
@for_all(
    st.lists(st.text("ab é|\n\n  \r\x0b\x1c ", max_size=60), min_size=1, max_size=4)
)
def test_line_stats_match_reference_counts(texts):
    stats = compute_line_stats(pa.array(texts))
    counts = (
        stats.words,
        stats.word_chars,
        stats.symbols,
        stats.is_duplicate,
        stats.repeat_words,
    )
    totals = zip(*(sum_segments(count, stats.offsets) for count in counts))
    assert list(totals) == [
        tuple(brute_force.word_counts(text).values())[:5] for text in texts
    ]


def test_ambiguous_line_is_classified_from_context(spark):
    text = f"{generate_text(40, 1)}\n\nRemedies\n{generate_text(40, 2)}\n{MENU_TEXT}"
    (row,) = quality.evaluate_quality(
        make_documents(spark, [text]), PRIOR_MODEL
    ).collect()
    assert row.line_is_content == [True] * 3 + [False] * 5
    assert row.kept and 0.85 < row.content_share < 0.95


def test_paragraph_between_duplicate_lines_is_classified_as_content(spark, dataset):
    docs, labels_df = (
        queries.read_table(spark, dataset, name) for name in ("documents", "labels")
    )
    test_df = make_documents(
        spark, [f"{generate_text(6, 1)}\n{generate_text(90, 2)}\n{generate_text(6, 1)}"]
    )
    (row,) = quality.evaluate_quality(
        test_df, quality.fit_line_model(docs, labels_df)
    ).collect()
    assert row.line_is_content[1] and row.kept


def test_filters_on_content_share_and_base_rules(spark):
    links = "\n".join(generate_text(12, n).replace(" ", " | ") for n in range(9))
    texts = [
        generate_text(50, 1),
        generate_text(49, 1),
        f"{generate_text(30, 1)} " * 2,
        f"{generate_text(60, 1000)}\n{links}",
    ]
    texts += [
        generate_text(80, 1).upper().replace(" ", "!! "),
        generate_text(100_000, 1, "south"),
    ]
    docs = make_documents(spark, [*texts, *EDGE_CASE_TEXTS]).withColumn(
        "kept", F.lit("x")
    )
    rows = sorted(quality.evaluate_quality(docs, PRIOR_MODEL).collect())
    assert list(map(counts_of, rows)) == list(
        map(brute_force.word_counts, [*texts, *EDGE_CASE_TEXTS])
    )
    assert [row.doc_id for row in rows if not row.base_failed] == [0, 3, 4, 5]
    assert [row.doc_id for row in rows if row.kept] == [0, 5]
    filtered_rows = sorted(
        map(tuple, quality.filter_by_quality(docs, PRIOR_MODEL).collect())
    )
    assert filtered_rows == [(0, texts[0], "x"), (5, texts[5], "x")]


def test_labels_override_prior(spark):
    """In this corpus, low-quality documents are those whose lines lack a trailing full stop."""

    def make_text(doc_id):
        lines = [generate_text(12, 10 * doc_id + line_index) for line_index in range(6)]
        return "\n".join(line if doc_id % 2 else line.rstrip(".") for line in lines)

    docs = make_documents(spark, map(make_text, range(204)))
    labels_df = labels(
        spark, [*((n, n % 2) for n in range(200)), (None, 0), (201, None), (1, 1)]
    )
    held_out_df = docs.filter("doc_id >= 200")
    assert (
        column(quality.evaluate_quality(held_out_df, PRIOR_MODEL), "kept") == [True] * 4
    )
    model = quality.fit_line_model(docs, labels_df)
    assert (
        column(quality.evaluate_quality(held_out_df, model), "kept")
        == [False, True] * 2
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_falls_back_to_prior_without_training_examples(spark, texts):
    model = quality.fit_line_model(
        make_documents(spark, texts), labels(spark, [(0, 1), (1, 0)])
    )
    assert (model.weights == PRIOR_MODEL.weights).all()
    assert (
        quality.filter_by_quality(make_documents(spark, texts), model).collect() == []
    )


def test_dataset_counts_match_reference(spark, dataset, given):
    rows = queries.quality_verdicts(spark, dataset).collect()
    expected = {
        doc_id: brute_force.word_counts(doc["text"]) for doc_id, doc in given.items()
    }
    assert {row.doc_id: counts_of(row) for row in rows} == expected
    assert not any(row.kept and row.base_failed for row in rows)


def test_held_out_accuracy_on_dataset(spark, dataset):
    docs, labels_df = (
        queries.read_table(spark, dataset, name) for name in ("documents", "labels")
    )
    model = quality.fit_line_model(docs, labels_df.filter("doc_id % 2 = 0"))
    ground_truth = pq.read_table(f"{dataset}/labels.parquet").to_pydict()
    ground_truth = dict(zip(ground_truth["doc_id"], ground_truth["quality"]))
    rows = quality.evaluate_quality(docs.filter("doc_id % 2 = 1"), model).collect()
    eval_rows = [
        row for row in rows if row.doc_id in ground_truth and not row.base_failed
    ]
    is_correct = [row.kept == ground_truth[row.doc_id] for row in eval_rows]
    assert len(is_correct) > 100 and sum(is_correct) >= 0.99 * len(is_correct)
