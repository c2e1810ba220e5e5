"""File manifests for the lake, which let jobs avoid listing or parsing the files they wrote.

Every write adds a manifest under ``<root>/_manifests``: a Parquet table with one row per file,
including its record keys. A small index tracks each day's manifests and whether they are
*complete*, meaning they cover every file in the day's folder. A day is incomplete during a write,
after an interrupted write, or if an external writer has modified it. Only those days are listed.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators.ordering import last_per_key
from shelfwatch.sources import file_tree
from shelfwatch.sources.storage import StoragePath, escape_glob
from shelfwatch.sources.tables import empty_dataframe

logger = logging.getLogger(__name__)

MANIFEST_DIR = "_manifests"

# A day's manifests are compacted into one when they reach this count.
MANIFESTS_PER_DAY = 32

# Suffix of files written by this library: a content hash, after the run timestamp for snapshots.
MANAGED_SUFFIX_PATTERN = r"\.(?:([0-9]{1,18})-)?[0-9a-f]{24}\.json\z"

KEYS_TYPE = "ARRAY<STRUCT<channel_name: STRING, message_id: BIGINT>>"
FILE_VERSION_COLUMNS = ["file_path", "size_bytes", "modified_at"]
_MANIFEST_SCHEMA = (
    f"{schemas.INVENTORY}, keys {KEYS_TYPE}, lake_day STRING, manifest BIGINT"
)


def _lake_day_from_path() -> Column:
    return F.substring_index("file_path", "/", 1).alias("lake_day")


class Manifests:
    """Manifests for the lake at ``root``. Assumes only one writer from this library at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables = f"{self.root}/{MANIFEST_DIR}/files"
        self._index_file = StoragePath(spark, f"{self.root}/{MANIFEST_DIR}/days.index")
        index = (
            json.loads(self._index_file.read_text())
            if self._index_file.exists()
            else {}
        )
        self._count: int = index.get("count", 0)
        self._names: dict[str, list[str]] = index.get("names", {})
        # Folder modification time of each complete day.
        self._complete: dict[str, int] = index.get("complete", {})

    def days(self) -> list[str]:
        """Return the days this library has written to."""
        return sorted(self._names)

    def files(self, days: Collection[str]) -> DataFrame:
        """Return the JSON files for ``days`` with their record ``keys``, or null if unknown."""
        complete, incomplete = self._sort_days(days)
        return self._noted(complete).union(self._listed(incomplete))

    @contextmanager
    def writing(self, days: Collection[str]) -> Iterator[DataFrame]:
        """Begin a write to ``days`` and yield their :meth:`files`.

        The caller must record every change with :meth:`note`. On success the days are marked
        complete, except those containing an external writer's files, which can be rewritten
        without updating the folder's modification time.
        """
        complete, incomplete = self._sort_days(days)
        to_compact = {
            day
            for day in complete
            if len(self._names.get(day, ())) >= MANIFESTS_PER_DAY
        }
        rebuilt = self._listed(incomplete).union(self._noted(to_compact))
        for day in set(days) - (complete - to_compact):
            self._names.pop(day, None)
        if invalidated := self._complete.keys() & days:
            self._complete = {
                day: self._complete[day] for day in self._complete.keys() - invalidated
            }
            self._save()
        external_days = set()
        if incomplete or to_compact:
            rebuilt = self.note(rebuilt, incomplete | to_compact)
            external_df = rebuilt.filter(
                ~F.col("file_path").rlike(MANAGED_SUFFIX_PATTERN)
            ).select("lake_day")
            external_days = {day for (day,) in external_df.distinct().collect()}
        yield self._noted(complete - to_compact).union(rebuilt)
        if folder_mtimes := StoragePath(self.spark, self.root).folder_times(
            set(days) - external_days
        ):
            self._complete |= folder_mtimes
            self._save()

    def note(self, files: DataFrame, days: Collection[str]) -> DataFrame:
        """Write and return a manifest of ``files`` and their ``keys``, indexed under ``days``."""
        self._count += 1
        name = f"{self._count}-{uuid.uuid4().hex[:8]}"
        version = F.lit(self._count).cast("long").alias("manifest")
        rows = files.select(
            *FILE_VERSION_COLUMNS,
            F.col("keys").cast(KEYS_TYPE),
            _lake_day_from_path(),
            version,
        )
        rows.sortWithinPartitions("file_path").write.parquet(f"{self._tables}/{name}")
        for day in days:
            self._names.setdefault(day, []).append(name)
        self._save()
        return self._read([name])

    def stream(self) -> DataFrame:
        """Stream a notification for every recorded file, starting from the first manifest."""
        reader = self.spark.readStream.schema(schemas.INVENTORY)
        return reader.parquet(f"{escape_glob(self._tables)}/*")

    def _sort_days(self, days: Collection[str]) -> tuple[set[str], set[str]]:
        """Split ``days`` into complete and incomplete sets, omitting days without a folder."""
        folder_mtimes = StoragePath(self.spark, self.root).folder_times(days)
        complete = {day for day, _ in folder_mtimes.items() & self._complete.items()}
        return complete, folder_mtimes.keys() - complete

    def _read(self, names: Collection[str]) -> DataFrame:
        paths = [escape_glob(f"{self._tables}/{name}") for name in sorted(names)]
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(*paths)

    def _noted(self, days: Collection[str]) -> DataFrame:
        """Return the latest manifest entry for each file in ``days``.

        A manifest still referenced by one day may contain stale rows for another day that has
        since been rebuilt, so rows older than their day's first current manifest are dropped.
        """
        names = {day: self._names[day] for day in self._names.keys() & days}
        if not names:
            return empty_dataframe(self.spark, _MANIFEST_SCHEMA)
        min_versions = {
            day: int(day_names[0].partition("-")[0]) for day, day_names in names.items()
        }
        min_version = F.from_json(
            F.lit(json.dumps(min_versions)), "MAP<STRING, BIGINT>"
        )[F.col("lake_day")]
        rows = self._read(set().union(*names.values())).filter(
            F.col("lake_day").isin(*names)
        )
        return last_per_key(
            rows.filter(F.col("manifest") >= min_version), ["file_path"], ["manifest"]
        )

    def _listed(self, days: Collection[str]) -> DataFrame:
        """List the files for ``days`` from storage, reusing manifest entries for unchanged ones."""
        if not days:
            return empty_dataframe(self.spark, _MANIFEST_SCHEMA)
        logger.info(
            "listing %d days of %s, whose manifests aren't complete",
            len(days),
            self.root,
        )
        num_tasks = min(len(days), self.spark.sparkContext.defaultParallelism)
        folder = F.lit(sorted(days))[F.col("id")]
        folders = self.spark.range(len(days), numPartitions=num_tasks).select(
            folder.alias("folder")
        )
        files = file_tree.list_folders(folders, self.root, max_depth=1)
        json_files = files.filter(F.col("file_path").endswith(".json"))
        joined = json_files.join(self._noted(days), FILE_VERSION_COLUMNS, "left")
        return joined.withColumn("lake_day", _lake_day_from_path())

    def _save(self) -> None:
        index = {"count": self._count, "names": self._names, "complete": self._complete}
        self._index_file.replace_text(json.dumps(index, sort_keys=True))
