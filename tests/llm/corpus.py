"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import SPARK_TYPES, assert_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "one two",
    "\n\n",
    "ጤና 𝔸 é é",
    "same",
    "same",
]

SYLLABLES = {
    "north": "ka ki ko ta ti to sk rk ak ik".split(),
    "south": "la le lu ma me mu ó ña ia el".split(),
    "east": "zh zy vy dz ow yv ży wo zd ov".split(),
}


def generate_text(num_words: int, seed: int, language: str = "north") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed and language."""
    rng = random.Random(f"{language} {seed}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Build a multi-partition DataFrame from the given rows and column types."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).repartition(3)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def column(df: DataFrame, name: str, key: str = "doc_id") -> list:
    """Collect a column's values, sorted by ``key``."""
    return [
        row[name]
        for row in sorted(df.select(key, name).collect(), key=lambda row: row[0])
    ]


def assert_matches_sql(df: DataFrame, sql: str, dataset: str) -> None:
    """Assert that ``df`` has the same schema and rows as the SQL result, which must be non-empty."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{dataset}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        expected_rows = expected.fetchall()
    assert expected_rows
    assert_rows(df, expected_rows)
