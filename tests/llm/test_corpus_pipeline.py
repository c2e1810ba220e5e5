import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
        **dict.fromkeys(
            ("kept", "score", "fingerprint", "spans", "length"), pa.string()
        ),
    }
)


def write_dataset(output_dir, rows):
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA), output_dir / "documents.parquet"
    )
    return str(output_dir)


def test_each_stage_produces_expected_output(spark, vocabularies, tmp_path):
    languages = ("north", "south", "east")
    rows = [
        (n, generate_text(80, n, languages[n % 3]), languages[n % 3]) for n in range(30)
    ]
    long_text = generate_text(30_000, 1, "south")
    rows += [
        (30, generate_text(60, 30).replace(" ", " | "), "north"),
        (31, " ".join(generate_text(30, 31, language) for language in languages), None),
        (32, long_text, "south"),
        (33, f"{long_text} More.", "south"),
        rows[0],
        # The email address is synthetic test data.
        (34, f"{generate_text(60, 34)} Write to kit@example.org", None),
        (None, generate_text(60, 35), "north"),
        *((40 + n, text, "north") for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    dataset = write_dataset(tmp_path, rows)
    docs = spark.read.parquet(f"{dataset}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == DOCUMENT_SCHEMA.names
        stage(spark, docs, dataset).write.parquet(f"{dataset}/{name}")
        docs = spark.read.parquet(f"{dataset}/{name}")
        results[name] = docs.orderBy("doc_id").collect()

    ids = {
        name: [row.doc_id for row in stage_rows] for name, stage_rows in results.items()
    }
    assert ids["quality_rules"] == [None, 0, *range(30), 31, 32, 33, 34]
    assert ids["language_id"] == [None, 0, *range(30), 32, 33, 34]
    assert ids["near_dedup"] == ids["personal_data"] == [None, *range(30), 32, 34]
    assert list(dict.fromkeys(ids["packing"])) == ids["personal_data"]
    redacted = results["personal_data"][-1]
    assert redacted.text == f"{generate_text(60, 34)} Write to [EMAIL]"
    assert (redacted.lang, redacted.n_chars) == ("north", len(redacted.text))


@pytest.mark.parametrize("rows", [[], [(None,)]])
def test_empty_or_all_null_input_returns_no_rows(spark, vocabularies, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_dataset(tmp_path, rows)).collect() == []


@pytest.mark.parametrize(
    "name, count",
    [("language_id", 6), ("near_dedup", 5), ("personal_data", 11), ("packing", 11)],
)
def test_downstream_stages_handle_edge_case_rows(
    spark, vocabularies, tmp_path, name, count
):
    rows = [
        *((n, text, "north") for n, text in enumerate(EDGE_CASE_TEXTS)),
        (3, "a", "north"),
        (None,),
    ]
    dataset = write_dataset(tmp_path, rows)
    docs = spark.read.parquet(f"{dataset}/documents.parquet")
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, docs, dataset).collect()) == count
    )


def test_pipeline_retains_most_documents_and_removes_duplicates(
    spark, vocabularies, dataset, given
):
    retained_ids = {row.doc_id for row in corpus_pipeline.run(spark, dataset).collect()}
    assert (
        len({given[doc_id]["text"] for doc_id in retained_ids})
        == len(retained_ids)
        > 0.7 * len(given)
    )
