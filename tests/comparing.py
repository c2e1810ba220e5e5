"""Helpers for comparing query results regardless of row order."""

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shelfwatch.queries.cross_check import load_cross_check_sql
from shelfwatch.sources.dataset import TABLES

# JSON columns, normalized before comparison so that formatting is ignored.
JSON_COLUMNS = ("raw_data", "object_counts", "top_objects")

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def open_dataset(dataset: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(dataset, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def run_reference_sql(query_name: str, dataset: Path | str) -> list[tuple]:
    """Run a query's reference SQL on the dataset and return the rows."""
    with open_dataset(dataset) as connection:
        return connection.sql(load_cross_check_sql(query_name)).fetchall()


def _normalize_value(column: str, value: object) -> object:
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        except ValueError:
            return value
    return value


def _normalize_and_sort_rows(
    columns: Sequence[str], rows: Iterable[tuple]
) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        (tuple(map(_normalize_value, columns, row)) for row in rows), key=sort_key
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12, abs_tol=1e-12)
    return found == expected


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order."""
    actual_rows = _normalize_and_sort_rows(df.columns, df.collect())
    expected_rows = _normalize_and_sort_rows(df.columns, expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert not actual_rows[len(expected_rows) :], "unexpected rows"
    assert not expected_rows[len(actual_rows) :], "missing rows"


def assert_matches_sql(df: DataFrame, query_name: str, dataset: Path | str) -> None:
    """Assert that ``df`` has the same schema and rows as the query's reference SQL result."""
    with open_dataset(dataset) as connection:
        expected = connection.sql(load_cross_check_sql(query_name))
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_rows(df, expected.fetchall())
