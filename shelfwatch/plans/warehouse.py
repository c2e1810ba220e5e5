"""Warehouse layout: one root directory for all managed tables, and their catalog registration."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwatch import schemas
from shelfwatch.operators.merges import image_number
from shelfwatch.operators.staging import stage_messages, staging_view_sql
from shelfwatch.session import run_concurrently
from shelfwatch.sources.catalog import Database
from shelfwatch.sources.storage import StoragePath
from shelfwatch.sources.tables import Table

BASE_TABLES = {
    "raw_messages": schemas.RAW_MESSAGES,
    "image_detections": schemas.IMAGE_DETECTIONS,
}
MARTS = ("dim_channels", "dim_dates", "fct_messages", "fct_image_detections")
PUBLISHED_TABLES = (*BASE_TABLES, "stage_messages", *MARTS)

# Maps each message table that reports can read to its product mention aggregate table.
MENTION_SUM_TABLES = {
    "serving_messages": "serving_mention_sums",
    "raw_messages": "mention_sums",
}

# Day partition expressions for the tables that grow with message volume.
_PARTITION_EXPRESSIONS = {
    "raw_messages": "date(message_date)",
    "serving_messages": "date(message_date)",
    "image_detections": "date(processed_at)",
    "mention_sums": "post_day",
    "serving_mention_sums": "post_day",
    "fct_messages": "date_key",
    "fct_image_detections": "date_key",
    "rejected_records": "date(landed_at)",
    "rejected_lake_records": "date(modified_at)",
    "unreadable_files": "date(modified_at)",
    "ingest_positions": "date(modified_at)",
    "first_posts": "lake_day",
    "latest_posts": "date(posted_at)",
    "channel_activity": "post_day",
    "enriched_images": "post_day",
    "photo_arrivals": "date(posted_at)",
    "posting_slots": "date(first_post)",
    "posting_sessions": "date(session_start)",
}

# Files within each day partition are sorted by the columns used for lookups.
_SORT_COLUMNS = {
    "raw_messages": ("channel_name", "message_id"),
    "serving_messages": ("channel_name", "message_id"),
    "mention_sums": ("channel_name",),
    "serving_mention_sums": ("channel_name",),
    "image_detections": ("image_number",),
    "ingest_positions": ("message_id",),
}
_LOOKUP_COLUMNS = {"image_detections": {"image_number": image_number}}


class Warehouse:
    """A collection of named tables, each stored in a subdirectory of ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = root.rstrip("/")
        self.exports = f"{self.folder}/exports"
        self._database_file = StoragePath(spark, f"{self.folder}/database.txt")

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        layout = (
            _PARTITION_EXPRESSIONS.get(name),
            _SORT_COLUMNS.get(name, ()),
            _LOOKUP_COLUMNS.get(name),
        )
        return Table(self.spark, f"{self.folder}/{name}", *layout, self._republish_base)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def reported_messages(self) -> str:
        """Return the name of the report source: the serving table if it exists, else the raw table."""
        for name in MENTION_SUM_TABLES:
            if self.table(name).exists():
                return name
        raise FileNotFoundError(f"there is no warehouse at {self.folder}")

    def ensure_tables(self) -> "Warehouse":
        """Create the raw message and detection tables if they do not exist."""
        for name, schema in BASE_TABLES.items():
            self.table(name).create_if_absent(schema)
        return self

    def adopt(self, name: str, path: str) -> "Warehouse":
        """Initialize a base table by copying existing Parquet data."""
        if name not in BASE_TABLES:
            raise ValueError(
                f"only {' and '.join(BASE_TABLES)} can be adopted, not {name!r}"
            )
        if self.table(name).exists():
            raise FileExistsError(f"{self.folder} already has a table {name}")
        self.table(name).overwrite(
            self.spark.read.schema(BASE_TABLES[name]).parquet(path)
        )
        return self

    def models(self) -> dict[str, DataFrame]:
        """Return the staging model and the existing marts, keyed by name."""
        marts = {name: self.read(name) for name in MARTS if self.table(name).exists()}
        return {"stage_messages": stage_messages(self.read("raw_messages")), **marts}

    def database(self) -> Database | None:
        """Return the catalog database the warehouse was last published to, if any."""
        if not self._database_file.exists():
            return None
        database = Database(self.spark, self._database_file.read_text())
        return database.create_if_absent(f"{self.folder}/catalog")

    def publish(self, name: str | None = None) -> Database | None:
        """Publish the base tables, the staging view and the existing marts to a catalog database.

        If ``name`` is omitted, the last published database is used, if any. Subsequent writes to
        a base table are immediately visible in the catalog, and therefore in the staging view.
        """
        if name:
            self._database_file.replace_text(name)
        database = self.database()
        if database:
            tables = map(self.ensure_tables().table, [*BASE_TABLES, *MARTS])
            tasks = [
                partial(database.publish_table, table)
                for table in tables
                if table.exists()
            ]
            run_concurrently(self.spark, *tasks)
            staging_sql = staging_view_sql(database.qualified("raw_messages"))
            database.publish_view("stage_messages", staging_sql)
        return database

    def _republish_base(self, table: Table) -> None:
        if table.name in BASE_TABLES and (database := self.database()):
            database.publish_table(table)
