"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the dataset directory. All but the
last preserve their input columns, including extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.language import fit_language_model, filter_by_language_score
from shelfwatch.llm.packing import pack_pieces
from shelfwatch.llm.personal_data import redact_personal_data
from shelfwatch.llm.quality import filter_by_quality
from shelfwatch.llm.queries import (
    checksummed_pieces,
    is_held_out,
    get_line_model,
    read_table,
)
from shelfwatch.llm.simhash import drop_near_duplicates
from shelfwatch.session import new_scratch_path, temporary_scratch


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or mostly boilerplate."""
    return filter_by_quality(docs, get_line_model(docs, sf_dir))


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label documents by language, dropping those with no letters or no dominant language."""
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows.

    Keeps the lowest ``doc_id`` in each cluster. Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, preserving all rows and null texts.

    Credentials are not PII and are not redacted; use ``secret_scan.find_secrets`` to detect them.
    """
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the token chunks into sequences, treating null text as empty."""
    return pack_pieces(checksummed_pieces(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents and return the final output.

    Each stage's output is materialized to shared storage, so losing an executor only recomputes
    part of one stage. A stage's temporary data is removed when it finishes.
    """
    output_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_scratch(spark, name):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
