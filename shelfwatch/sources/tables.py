"""Day-partitioned Parquet tables with atomic commits, so an interrupted job can't corrupt them.

A job writes the changed partitions to a new directory, then commits by replacing the table's
pointer: a small file that maps each day to its current directory. Data files are never modified or
deleted, so a DataFrame keeps reading the same snapshot. A table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.operators import row_marks
from shelfwatch.operators.joins import filter_by_keys
from shelfwatch.operators.key_ranges import key_range_predicate
from shelfwatch.operators.merges import diff_rows
from shelfwatch.session import checkpoint_table, temporary_scratch, with_settings
from shelfwatch.sources.storage import StoragePath

# Spark's partition name for null values. It also holds all rows of an unpartitioned table.
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
DAY_COLUMN = "day"

# Write several row groups per file so that min/max statistics can prune most of a sorted file.
ROW_GROUP_BYTES = 8 << 20

# Text and raw JSON compress much better with zstd than with the default Snappy.
COMPRESSION = "zstd"

# Limit AQE coalescing: even a small write can produce hundreds of partition files, which a single
# task would open sequentially.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}

# Stop Hadoop from writing a checksum sidecar for every data file on local or mounted disks. Reads
# verify Parquet's own page checksums instead.
_WRITE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_READ_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}


class TableSnapshot(NamedTuple):
    """Metadata for one version of a table, where ``writes`` is the version number.

    ``folders`` maps each day to its directory, relative to the table root. ``changed_in`` maps each
    day to the version that last changed or emptied it. Jobs use ``follows`` to record how much of
    the table's upstream sources they have processed.
    """

    writes: int
    columns: str
    folders: dict[str, str]
    changed_in: dict[str, int]
    follows: dict[str, Any]

    def days_changed_after(self, writes: int) -> list[str]:
        return [day for day, version in self.changed_in.items() if version > writes]


class DayChange(NamedTuple):
    """Row counts for an update to one partition. A modified row counts as removed and added."""

    day: str
    rows_added: int
    rows_removed: int


class StagedWrite(NamedTuple):
    """A write whose data files are complete but invisible to readers until it is committed.

    A staged update that changes any rows has a per-partition ``summary`` and the changed rows in
    ``changes``, where ``_change`` is the net change in each row's count. Those rows are stored in
    the scratch directory of the caller that staged the update.
    """

    table: "Table"
    before: TableSnapshot
    after: TableSnapshot
    changes: DataFrame | None = None
    summary: Sequence[DayChange] = ()

    @property
    def days(self) -> list[str]:
        """The day partitions that this write changes or empties."""
        return self.after.days_changed_after(self.before.writes)

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the table as it will be after the commit."""
        return self.table.read(days, at=self.after)

    def commit(self, follows: Mapping[str, Any] | None = None) -> None:
        self.table.switch(
            self.after._replace(follows={**self.after.follows, **(follows or {})})
        )


class _KeySplit(NamedTuple):
    """A table split by key: ``found`` holds matching rows, ``others(days)`` reads the rest."""

    found: DataFrame
    others: Callable[[Collection[str]], DataFrame]


def day_name(day: str) -> Column:
    """Return each row's partition name for the SQL partition expression ``day``."""
    return F.coalesce(F.expr(day).cast("string"), F.lit(NULL_DAY_PARTITION))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{ddl}>>)) LIMIT 0")


class Table:
    """A versioned Parquet table stored in its own directory.

    ``day`` is the SQL partition expression; an unpartitioned table is always rewritten in full.
    Partition files are sorted by ``order``. They also store the derived ``bigint`` columns in
    ``lookups``, which can be used as keys but are hidden from readers. ``on_switch`` is called
    after each pointer update.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        day: str | None = None,
        order: Sequence[str] = (),
        lookups: Mapping[str, Callable[[], Column]] | None = None,
        on_switch: Callable[["Table"], None] = lambda table: None,
    ):
        self.spark = spark
        self.folder = StoragePath(spark, folder).qualified()
        self.name = self.folder.rpartition("/")[2]
        self.day = day
        self._order = order
        self._lookups = lookups or {}
        self._on_switch = on_switch
        self._pointer_file = StoragePath(spark, f"{self.folder}/current.json")

    def exists(self) -> bool:
        return self._pointer_file.exists()

    def pointer(self) -> TableSnapshot:
        """Return the current snapshot. Raises ``FileNotFoundError`` if the table doesn't exist."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.folder}")
        return TableSnapshot(**json.loads(self._pointer_file.read_text()))

    def switch(self, pointer: TableSnapshot) -> None:
        """Atomically make ``pointer`` the current snapshot."""
        self._pointer_file.replace_text(
            json.dumps(pointer._asdict(), indent=1, sort_keys=True)
        )
        self._on_switch(self)

    def read(
        self, days: Collection[str] | None = None, at: TableSnapshot | None = None
    ) -> DataFrame:
        """Read the whole table, or only ``days`` without listing any other partition."""
        snapshot = at or self.pointer()
        selected_days = (
            snapshot.folders if days is None else snapshot.folders.keys() & days
        )
        paths = [
            f"{self.folder}/{snapshot.folders[day]}" for day in sorted(selected_days)
        ]
        if not paths:
            return empty_dataframe(self.spark, snapshot.columns)
        return (
            self.spark.read.schema(snapshot.columns)
            .options(**_READ_OPTIONS)
            .parquet(*paths)
        )

    def find(self, keys: DataFrame, days: Collection[str] | None = None) -> DataFrame:
        """Return the rows that match ``keys`` on all of its columns, optionally within ``days``.

        Range predicates on integer keys are pushed down to the scan. Matching partitions are found
        first from the key columns alone, so full rows are read only from those partitions.
        """
        return self._split(checkpoint_table(keys.distinct()), days).found

    def _split(self, keys: DataFrame, days: Collection[str] | None) -> _KeySplit:
        """Split the table into the rows that match ``keys`` and those that don't.

        A search of all partitions records its matches in row bitmaps, so only keys are shuffled.
        """
        snapshot = self.pointer()
        file_schema = ", ".join(
            [snapshot.columns, *(f"{name} BIGINT" for name in self._lookups)]
        )
        file_snapshot = snapshot._replace(columns=file_schema)
        in_key_range = key_range_predicate(keys)

        def read_candidates(days: Collection[str] | None) -> DataFrame:
            return self.read(days, at=file_snapshot).filter(in_key_range)

        def filter_matches(rows: DataFrame) -> DataFrame:
            return filter_by_keys(self._with_lookups(rows), keys, "left_semi").drop(
                *self._lookups
            )

        def read_unmatched(selected_days: Collection[str]) -> DataFrame:
            rows = self.read(selected_days)
            return (
                row_marks.filter_by_bitmaps(rows, bitmaps, False)
                if days.keys() & selected_days
                else rows
            )

        if self.day and days is None and snapshot.folders:
            positions_df = filter_matches(
                row_marks.with_row_positions(read_candidates(None))
            )
            day = F.min(self._day_name()).alias(DAY_COLUMN)
            bitmaps = checkpoint_table(row_marks.build_row_bitmaps(positions_df, day))
            days = dict(bitmaps.groupBy(DAY_COLUMN).count().collect())
            if not days:
                return _KeySplit(self.read(days), self.read)
            if sum(days.values()) <= row_marks.MAX_BITMAPS:
                matched_df = row_marks.filter_by_bitmaps(
                    read_candidates(days), bitmaps, True
                )
                return _KeySplit(matched_df.drop(*self._lookups), read_unmatched)
        # All consumers of the matched rows reuse this shuffle, so the join runs only once.
        return _KeySplit(
            filter_matches(read_candidates(days)).hint("rebalance"),
            partial(self._without, keys),
        )

    def _without(self, keys: DataFrame, days: Collection[str]) -> DataFrame:
        return filter_by_keys(self._with_lookups(self.read(days)), keys, "left_anti")

    def create_if_absent(self, schema: StructType | str) -> "Table":
        """Create an empty table if it doesn't already exist."""
        if not self.exists():
            self.overwrite(empty_dataframe(self.spark, schema), days=())
        return self

    def stage(
        self, rows: DataFrame, days: Collection[str] | None = None, by_day: bool = False
    ) -> StagedWrite:
        """Stage an overwrite of the whole table, or of ``days``, which must cover all ``rows``.

        Set ``by_day`` to skip the shuffle when the rows already come from day-partitioned files.
        """
        before = self.pointer() if self.exists() else TableSnapshot(0, "", {}, {}, {})
        written_dirs = self._write(rows, by_day) if days is None or days else {}
        replaced_days = set(before.folders if days is None else days)
        retained_dirs = {
            day: folder
            for day, folder in before.folders.items()
            if day not in replaced_days
        }
        if conflicting_days := sorted(retained_dirs.keys() & written_dirs):
            raise ValueError(
                f"{self.name} got rows of days that were to stay: {conflicting_days}"
            )
        after = before._replace(
            writes=before.writes + 1,
            columns=rows.schema.toNullable().toDDL(),
            folders={**retained_dirs, **written_dirs},
            changed_in=before.changed_in
            | dict.fromkeys([*replaced_days, *written_dirs], before.writes + 1),
        )
        return StagedWrite(self, before, after)

    def overwrite(
        self,
        rows: DataFrame,
        days: Collection[str] | None = None,
        follows: Mapping[str, Any] | None = None,
    ) -> None:
        """Call :meth:`stage` and commit the result."""
        self.stage(rows, days).commit(follows)

    def stage_update(
        self,
        keys: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        days: Collection[str] | None = None,
        found: DataFrame | None = None,
    ) -> StagedWrite:
        """Stage an update that replaces the rows matching ``keys`` with ``merge_fn`` of those rows.

        Pass ``found`` to reuse a result of :meth:`find`. The merged rows are diffed against the
        existing ones, and only partitions that changed are rewritten.
        """
        empty_df = self.read(days=())
        if not self.pointer().folders:
            return self._stage_first(merge_fn(empty_df).to(empty_df.schema))
        # Checkpoint the keys so they are computed once and every join has size statistics.
        keys = checkpoint_table(keys.distinct())
        if found is None:
            found, read_unmatched = self._split(keys, days)
        else:
            read_unmatched = partial(self._without, keys)
        diff_df = diff_rows(found, merge_fn(found).to(empty_df.schema))
        diff_df = checkpoint_table(diff_df, COMPRESSION)
        changes = diff_df.filter(F.col("_change") != 0).drop("_copies")
        if not (summary := self._summarize(changes)):
            return self.stage(empty_df, days=())
        changed_days = [change.day for change in summary]
        copies = F.explode(
            F.array_repeat(F.lit(0), F.col("_copies").cast("int"))
        ).alias("_copy")
        merged_df = diff_df.filter(self._day_name().isin(changed_days)).select(
            "*", copies
        )
        rows = (
            read_unmatched(changed_days)
            .select(empty_df.columns)
            .union(merged_df.select(empty_df.columns))
        )
        return self.stage(rows, changed_days)._replace(changes=changes, summary=summary)

    def update(
        self,
        keys: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        days: Collection[str] | None = None,
        found: DataFrame | None = None,
        follows: Mapping[str, Any] | None = None,
    ) -> None:
        """Call :meth:`stage_update` and commit the result."""
        with temporary_scratch(self.spark, "update"):
            self.stage_update(keys, merge_fn, days, found).commit(follows)

    def replace(
        self, rows: DataFrame, keys: DataFrame, found: DataFrame | None = None
    ) -> None:
        """Delete the rows that match ``keys`` on all of its columns, and insert ``rows``."""
        self.create_if_absent(rows.schema).update(keys, lambda _: rows, found=found)

    def _stage_first(self, rows: DataFrame) -> StagedWrite:
        """Stage a write to an empty table, skipping the diff because every row is an insert."""
        if rows.isEmpty():
            return self.stage(rows, days=())
        staged = self.stage(rows)
        changes = staged.read().withColumn("_change", F.lit(1))
        return staged._replace(changes=changes, summary=self._summarize(changes))

    def _summarize(self, changes: DataFrame) -> list[DayChange]:
        sums = (
            F.sum(F.greatest(F.col("_change") * sign, F.lit(0))) for sign in (1, -1)
        )
        return sorted(
            map(DayChange._make, changes.groupBy(self._day_name()).agg(*sums).collect())
        )

    def _day_name(self) -> Column:
        return day_name(self.day or "NULL")

    def _with_lookups(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: column_fn() for name, column_fn in self._lookups.items()}
        )

    def _write(self, rows: DataFrame, by_day: bool) -> dict[str, str]:
        """Write to a new directory and return each partition's path relative to the table root."""
        data_dir = f"data/{uuid.uuid4().hex}"
        path = f"{self.folder}/{data_dir}"
        if not self.day:
            rows.write.parquet(path, compression=COMPRESSION)
            return {NULL_DAY_PARTITION: data_dir}
        rows = self._with_lookups(rows).withColumn(DAY_COLUMN, F.expr(self.day))
        if not by_day:
            rows = with_settings(rows.hint("rebalance", DAY_COLUMN), _WRITE_SETTINGS)
        writer = rows.sortWithinPartitions(DAY_COLUMN, *self._order).write.options(
            **_WRITE_OPTIONS
        )
        writer = writer.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
            DAY_COLUMN
        )
        writer.parquet(path, compression=COMPRESSION)
        names = StoragePath(self.spark, path).names()
        return {
            name.partition("=")[2]: f"{data_dir}/{name}"
            for name in names
            if "=" in name
        }
