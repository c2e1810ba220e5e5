"""Tests for table storage and publishing tables to the catalog."""

import shutil
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import row_marks
from shelfwatch.sources.catalog import Database
from shelfwatch.sources.tables import NULL_DAY_PARTITION, Table
from tests.comparing import assert_rows
from tests.scans import shuffled_columns

FIRST, SECOND, THIRD, FOURTH = (date(2026, 3, day) for day in (1, 2, 3, 4))
INITIAL_ROWS = [
    (1, FIRST, "old"),
    (2, SECOND, "old"),
    (3, SECOND, "old"),
    (4, THIRD, "old"),
]


def make_df(spark, *rows):
    return spark.createDataFrame(list(rows), "id BIGINT, posted DATE, label STRING")


def upsert_rows(table, *rows):
    updates_df = make_df(table.spark, *rows)
    table.replace(updates_df, updates_df.select("id"))


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with three day partitions under a path that needs URI escaping."""
    partitioned_table = Table(
        spark, str(tmp_path / "it's a+b %20" / "things"), day="posted"
    )
    partitioned_table.overwrite(make_df(spark, *INITIAL_ROWS))
    return partitioned_table


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, f"test_{uuid.uuid4().hex}").create_if_absent(
        str(tmp_path / "catalog")
    )


def test_corrupt_partition_file_is_detected_without_checksum_file(table, tmp_path):
    (file,) = tmp_path.glob(f"*/things/data/*/day={FIRST}/*")
    # Corrupt one value while keeping the file well-formed.
    file.write_bytes(file.read_bytes().replace(b"old", b"odd", 1))
    with pytest.raises(Exception, match="CRC checksum verification failed"):
        table.read().collect()


def test_upsert_rewrites_only_affected_partition(table):
    files_before = set(table.read().inputFiles())
    upsert_rows(table, (2, SECOND, "new"), (5, SECOND, "new"))
    files_after = set(table.read().inputFiles())
    assert files_before & files_after == {
        file for file in files_before if str(SECOND) not in file
    }
    assert table.pointer().days_changed_after(1) == [str(SECOND)]
    assert_rows(
        table.read([str(SECOND)]),
        [(2, SECOND, "new"), INITIAL_ROWS[2], (5, SECOND, "new")],
    )


def test_upsert_removes_moved_row_from_old_partition(table):
    upsert_rows(table, (1, FOURTH, "moved"), (2, None, "undated"))
    assert_rows(
        table.read(), [(1, FOURTH, "moved"), (2, None, "undated"), *INITIAL_ROWS[2:]]
    )
    assert sorted(table.pointer().folders) == [
        str(SECOND),
        str(THIRD),
        str(FOURTH),
        NULL_DAY_PARTITION,
    ]


def test_pointer_size_scales_with_partitions_not_writes(table):
    for label in "abc":
        upsert_rows(table, (None, THIRD, label))
    assert_rows(table.read(), [*INITIAL_ROWS, (None, THIRD, "c")])
    assert len(table.pointer().folders) == len(table.pointer().changed_in) == 3


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "label", F.assert_true(F.col("id") < 4).cast("string")
    )
    with pytest.raises(Exception, match="is not true"):
        table.overwrite(failing_df)
    with pytest.raises(ValueError, match="were to stay"):
        table.overwrite(make_df(spark, (9, FIRST, "stray")), days=[str(SECOND)])
    assert_rows(table.read(), INITIAL_ROWS)


def test_existing_reader_keeps_its_snapshot_after_overwrite(spark, table):
    snapshot_df = table.read()
    table.overwrite(make_df(spark, INITIAL_ROWS[0]))
    assert (snapshot_df.count(), table.read().count()) == (4, 1)


def test_copied_table_reads_its_own_files(spark, tmp_path):
    Table(spark, str(tmp_path / "original")).overwrite(spark.range(3))
    copied_df = Table(
        spark, str(shutil.copytree(tmp_path / "original", tmp_path / "copy"))
    ).read()
    assert copied_df.count() == 3 and all(
        "/copy/" in file for file in copied_df.inputFiles()
    )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


@pytest.mark.parametrize("day", ["posted", "date(posted)", None])
def test_catalog_reflects_full_and_partial_updates(spark, tmp_path, database, day):
    table = Table(spark, str(tmp_path / "it's a+b %20" / "things"), day)
    changes = [
        lambda: table.overwrite(make_df(spark)),
        lambda: table.overwrite(make_df(spark, *INITIAL_ROWS)),
        lambda: [
            upsert_rows(table, (1, None, "undated")),
            upsert_rows(table, (4, FOURTH, "moved")),
        ],
        lambda: upsert_rows(table, (1, None, "again")),
        lambda: upsert_rows(table, (1, SECOND, "dated")),
        lambda: table.overwrite(table.read().withColumn("more", F.lit(1))),
    ]
    for apply_change in changes:
        apply_change()
        database.publish_table(table)
        assert database.kind("things") == "table"
        assert_rows(
            database.read("things").select(table.read().columns), table.read().collect()
        )


def test_publish_does_not_replace_managed_table(spark, table, database):
    table.read().write.saveAsTable(f"{database.name}.things")
    with pytest.raises(ValueError, match="managed"):
        database.publish_table(table)
    assert database.read("things").count() == 4


def test_key_lookup_and_upsert_do_not_shuffle_existing_rows(
    table, as_on_a_cluster, monkeypatch
):
    original_stage = Table.stage
    shuffled_column_sets = []

    def stage_spy(self, df, *args):
        shuffled_column_sets.append(shuffled_columns(df))
        return original_stage(self, df, *args)

    monkeypatch.setattr(Table, "stage", stage_spy)
    assert shuffled_columns(table.find(table.spark.range(2, 4))) == set()
    upsert_rows(table, (2, SECOND, "new"))
    assert shuffled_column_sets == [set()]
    assert_rows(table.read(), [INITIAL_ROWS[0], (2, SECOND, "new"), *INITIAL_ROWS[2:]])


@pytest.mark.parametrize("max_bitmaps", [row_marks.MAX_BITMAPS, 1])
def test_upsert_handles_large_files_with_duplicate_and_null_keys(
    table, monkeypatch, max_bitmaps
):
    monkeypatch.setattr(row_marks, "MAX_BITMAPS", max_bitmaps)
    existing_rows = [
        (n % 50_000 or None, FIRST if n % 9 else None, f"old {n}")
        for n in range(80_000)
    ]
    updates = [(n or None, SECOND, "new") for n in range(0, 60_000, 7)]
    update_keys = {row[0] for row in updates}
    table.overwrite(make_df(table.spark, *existing_rows))
    matched_df = table.find(make_df(table.spark, *updates).select("id"))
    assert_rows(matched_df, [row for row in existing_rows if row[0] in update_keys])
    upsert_rows(table, *updates)
    assert_rows(
        table.read(),
        [*updates, *(row for row in existing_rows if row[0] not in update_keys)],
    )
