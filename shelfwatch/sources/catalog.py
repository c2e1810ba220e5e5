"""Publish stored tables and views to the Spark catalog for SQL consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwatch.functions.text import sql_text
from shelfwatch.sources.tables import (
    DAY_COLUMN,
    NULL_DAY_PARTITION,
    TableSnapshot,
    Table,
)

_TABLE_TYPES = {"EXTERNAL": "table", "VIEW": "view"}

# Table properties recording the source (location and schema) and its published version (write count).
_SOURCE = "shelfwatch.source"
_WRITES = "shelfwatch.writes"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Database:
    """A catalog database of external tables and views. It never owns or deletes data files."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def create_if_absent(self, location: str) -> "Database":
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)} LOCATION {sql_text(location)}"
        )
        return self

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def kind(self, name: str) -> str | None:
        """Return 'table' or 'view', or ``None`` if nothing is published under the name.

        Raises ``ValueError`` for a managed table: this library did not create it, and dropping it
        would delete its data files.
        """
        qualified_name = self.qualified(name)
        if not self.spark.catalog.tableExists(qualified_name):
            return None
        table_type = self.spark.catalog.getTable(qualified_name).tableType
        if table_type not in _TABLE_TYPES:
            raise ValueError(
                f"{qualified_name} is a managed table; publish in another database"
            )
        return _TABLE_TYPES[table_type]

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view."""
        if self.kind(name) == "table":
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def publish_table(self, table: Table) -> None:
        """Point an external table of the same name at a stored table's current snapshot.

        A day-partitioned table uses its own day column if it has one, or an added ``day`` column
        otherwise. Only partitions that changed since the last publish are updated, one at a time.
        The table stays readable during these updates, and an interrupted call is safe to retry.
        """
        qualified_name = self.qualified(table.name)
        snapshot = table.pointer()
        source_id = f"{table.folder} {snapshot.columns}"
        object_type = self.kind(table.name)
        properties = (
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect())
            if object_type
            else {}
        )
        published_version = (
            int(properties[_WRITES]) if properties.get(_SOURCE) == source_id else 0
        )
        if published_version == snapshot.writes:
            return
        if not published_version:
            if object_type:
                self.spark.sql(f"DROP {object_type} {qualified_name}")
            self.spark.sql(
                f"CREATE TABLE {qualified_name} {_table_definition_sql(table, snapshot)}"
            )
        properties_sql = (
            f"'{_SOURCE}' = {sql_text(source_id)}, '{_WRITES}' = '{snapshot.writes}'"
        )
        for clause in [
            *_alter_partition_clauses(table, snapshot, published_version),
            f"SET TBLPROPERTIES ({properties_sql})",
        ]:
            self.spark.sql(f"ALTER TABLE {qualified_name} {clause}")


def _partition_column(table: Table, snapshot: TableSnapshot) -> str:
    return (
        table.day
        if table.day in StructType.fromDDL(snapshot.columns).names
        else DAY_COLUMN
    )


def _table_definition_sql(table: Table, snapshot: TableSnapshot) -> str:
    if not table.day:
        return f"({snapshot.columns}) USING parquet {_location_clause(table, snapshot, NULL_DAY_PARTITION)}"
    partition_col = _partition_column(table, snapshot)
    schema_ddl = (
        snapshot.columns
        if partition_col == table.day
        else f"{snapshot.columns}, {partition_col} DATE"
    )
    return f"({schema_ddl}) USING parquet PARTITIONED BY ({partition_col}) LOCATION {sql_text(table.folder)}"


def _location_clause(table: Table, snapshot: TableSnapshot, day: str) -> str:
    return "LOCATION " + sql_text(f"{table.folder}/{snapshot.folders[day]}")


def _alter_partition_clauses(
    table: Table, snapshot: TableSnapshot, published_version: int
) -> list[str]:
    """Build the ``ALTER TABLE`` clauses that advance ``published_version`` to ``snapshot``."""
    if not table.day:
        return [f"SET {_location_clause(table, snapshot, NULL_DAY_PARTITION)}"]
    partition_col = _partition_column(table, snapshot)
    to_upsert, to_drop = [], []
    for day in snapshot.days_changed_after(published_version):
        partition_spec = f"PARTITION ({partition_col} = {'NULL' if day == NULL_DAY_PARTITION else sql_text(day)})"
        if day in snapshot.folders:
            to_upsert.append((partition_spec, _location_clause(table, snapshot, day)))
        else:
            to_drop.append(partition_spec)
    clauses = [f"DROP IF EXISTS {', '.join(to_drop)}"] if to_drop else []
    if to_upsert:
        clauses.append(f"ADD IF NOT EXISTS {' '.join(map(' '.join, to_upsert))}")
    if published_version:
        clauses += [
            f"{partition_spec} SET {location}" for partition_spec, location in to_upsert
        ]
    return clauses
