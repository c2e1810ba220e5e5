"""Queries that run the operators with production parameters on a dataset directory's tables.

Each query returns one audit record per row, with counts, digests and decisions rather than raw
text or token ids.
"""

import logging
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import identifiers, secret_scan
from shelfwatch.llm.clustering import cluster_vectors
from shelfwatch.llm.collocations import mine_collocations, rank_collocations
from shelfwatch.llm.harmonic_packing import pack_harmonic, tokenize_documents
from shelfwatch.llm.language import fit_language_model, identify_languages
from shelfwatch.llm.packing import split_into_pieces, pack_pieces
from shelfwatch.llm.personal_data import find_personal_data
from shelfwatch.llm.quality import LineModel, fit_line_model, evaluate_quality
from shelfwatch.llm.sentence_pieces import (
    decode_documents,
    encode_documents,
    load_piece_model,
)
from shelfwatch.llm.sharding import assign_shards, record_size
from shelfwatch.llm.simhash import near_duplicate_groups
from shelfwatch.llm.spans import span_report
from shelfwatch.llm.style_tree import extract_main_text
from shelfwatch.llm.token_ids import ID_TYPE, resolve_tokenizer_path
from shelfwatch.session import materialize_and_cleanup
from shelfwatch.sources.dataset import table_path
from shelfwatch.sources.storage import StoragePath

logger = logging.getLogger(__name__)

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "size")

# DuckDB SQL reference implementations of two of the queries, over the same dataset tables.
_SQL_DIR = resources.files(__package__) / "sql"
VECTOR_CLUSTERS_SQL = (_SQL_DIR / "vector_clusters.sql").read_text(encoding="utf-8")
TOP_COLLOCATIONS_SQL = (_SQL_DIR / "top_collocations.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, dataset: str, table_name: str) -> DataFrame:
    """Read a dataset's ``documents``, ``pages``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(dataset, table_name))


def get_line_model(docs: DataFrame, dataset: str) -> LineModel:
    """Fit the line model on the dataset's ``labels`` table, or return the prior if it is missing."""
    if not StoragePath(docs.sparkSession, table_path(dataset, "labels")).exists():
        logger.warning(
            "%s has no labels, so lines are judged by the prior alone", dataset
        )
        return LineModel.prior()
    return fit_line_model(docs, read_table(docs.sparkSession, dataset, "labels"))


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out from language model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces of at most 2,048 tokens and add a checksum of the token ids."""
    pieces_df = split_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return pieces_df.select(
        *pieces_df.drop("ids").columns, F.crc32("ids").alias("ids_crc32"), "ids"
    )


def packed_pieces(spark: SparkSession, dataset: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens, returning one row per piece."""
    return pack_pieces(
        checksummed_pieces(read_table(spark, dataset, "documents")).drop("ids")
    )


def secret_findings(spark: SparkSession, dataset: str) -> DataFrame:
    """Report the credential spans found in each document."""
    findings_df = secret_scan.find_secrets(read_table(spark, dataset, "documents"))
    return span_report(findings_df, secret_scan.RULE_KINDS)


def page_texts(spark: SparkSession, dataset: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = extract_main_text(read_table(spark, dataset, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its group of exact and near duplicates."""
    groups_df = near_duplicate_groups(read_table(spark, dataset, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_assignments(spark: SparkSession, dataset: str) -> DataFrame:
    """Assign documents to 24 shards with equal row counts, by language, source and size."""
    metadata_df = read_table(spark, dataset, "documents").select(
        "doc_id",
        record_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        "lang",
        "source",
    )
    return assign_shards(metadata_df, SHARD_DIMENSIONS, SHARDS, balance="rows").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def personal_data_findings(spark: SparkSession, dataset: str) -> DataFrame:
    """Report the PII spans found in each document."""
    findings_df = find_personal_data(read_table(spark, dataset, "documents"))
    return span_report(findings_df, identifiers.RULE_KINDS)


def piece_round_trips(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL))
    encoded_df = encode_documents(read_table(spark, dataset, "documents"), model)
    return decode_documents(encoded_df, model).select(
        "doc_id",
        F.expr(f"length(ids) DIV {ID_TYPE.itemsize}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out split."""
    docs = read_table(spark, dataset, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's quality metrics, content share and ``kept`` flag."""
    docs = read_table(spark, dataset, "documents")
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = evaluate_quality(docs, get_line_model(docs, dataset))
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "content_share"
    )


def vector_clusters(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each embedding's cluster (16 clusters, three iterations) and its centroid's digest."""
    serialized_centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return cluster_vectors(read_table(spark, dataset, "embeddings")).select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2(serialized_centroid, 256).alias("centroid_sha256"),
    )


def top_collocations(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each language's top 2,000 collocations among phrases occurring at least 100 times."""
    docs = read_table(spark, dataset, "documents")
    ranked_df = materialize_and_cleanup(
        spark, "ranked", lambda: rank_collocations(mine_collocations(docs))
    )
    return ranked_df.drop("cut")


def harmonic_pieces(spark: SparkSession, dataset: str) -> DataFrame:
    """Pack all documents by size class into sequences of up to 4,096 tokens, one row per piece."""
    docs = read_table(spark, dataset, "documents")
    tokenized_df = tokenize_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), end_id=2
    )
    return pack_harmonic(tokenized_df).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )
