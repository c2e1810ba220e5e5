"""Tests for directory trees and JSON lake reads and writes. Corrupt files are synthetic."""

import json

import pyarrow.fs as arrow_fs
import pytest
from pyspark import TaskContext

from shelfwatch.sources import file_tree, lake
from tests.building import (
    NOW,
    make_lake_record_row,
    parse_timestamp,
    make_dataframe,
    read_lake_data_files,
    make_record,
    write_tree,
)
from tests.comparing import assert_rows


def make_lake_records(spark, *rows):
    return make_dataframe(spark, "lake_records", rows)


def read_lake_columns(spark, root, *columns):
    return lake.read_lake(spark, str(root)).select("lake_day", "message_id", *columns)


def test_large_tree_is_listed_in_multiple_passes_and_read_in_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_tree, "ENTRIES_PER_TASK", 2)
    monkeypatch.setattr(file_tree, "BYTES_PER_BATCH", 3)
    files = {
        f"{a}/_{b}/.{c}": b"x" * c for a in range(3) for b in range(3) for c in range(4)
    }
    root = write_tree(tmp_path, files)
    contents_df = file_tree.read_files(file_tree.list_files(spark, root), root)
    assert_rows(contents_df.select("file_path", "content"), files.items())


def test_remote_store_supports_list_read_and_write(spark, tmp_path, monkeypatch):
    def open_as_remote(root):
        return (
            arrow_fs.SubTreeFileSystem("/", arrow_fs.LocalFileSystem()),
            root[len("file:/") :],
        )

    monkeypatch.setattr(file_tree, "_open_root", open_as_remote)
    root = write_tree(tmp_path, {"a/b/old": b"", "top": b"1"})
    file_tree.write_files(
        spark.sql("SELECT 'a/new' AS file_path, '2' AS content"), root
    )
    contents_df = file_tree.read_files(file_tree.list_files(spark, root), root)
    expected = [("a/b/old", b""), ("top", b"1"), ("a/new", b"2")]
    assert_rows(contents_df.select("file_path", "content"), expected)


def test_file_writes_are_idempotent_on_task_retry(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost for the test")
            yield batch

    files_df = spark.range(6, numPartitions=2).selectExpr(
        "'a/' || id AS file_path", "'x' AS content"
    )
    stored_df = file_tree.store_files(files_df, str(tmp_path))
    assert stored_df.mapInArrow(fail_on_first_attempt, stored_df.schema).count() == 6
    assert read_lake_data_files(tmp_path) == {f"a/{i}": b"x" for i in range(6)}


def test_files_cannot_be_written_outside_the_root(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("a/../../b", "text")], "file_path STRING, content STRING"
    )
    with pytest.raises(Exception, match="lies outside"):
        file_tree.write_files(files_df, str(tmp_path / "root"))
    assert read_lake_data_files(tmp_path) == {}


def test_missing_lake_has_no_rows(spark, tmp_path):
    for read in (lake.scan_lake, lake.lake_inventory):
        assert read(spark, str(tmp_path / "missing")).isEmpty()


def test_scan_lake_date_rejects_invalid_date(spark, tmp_path):
    with pytest.raises(ValueError):
        lake.scan_lake_date(spark, str(tmp_path), "../elsewhere")


def test_defaults_apply_to_missing_keys_but_not_nulls_or_invalid_types(spark, tmp_path):
    fields = ["message_text", "has_media", "views"]
    values = [(None, None, None), (5, "true", "n/a"), ("5", True, "7"), ("", 1, 1.0)]
    records = [
        make_record(0),
        *(make_record(n, **dict(zip(fields, v))) for n, v in enumerate(values, 1)),
    ]
    scanned_df = lake.scan_lake(spark, write_tree(tmp_path, {"day/a.json": records}))
    nulls = None, None, None
    expected = [
        (0, "", False, 0),
        (1, *nulls),
        (2, *nulls),
        (3, "5", True, 7),
        (4, "", None, None),
    ]
    assert_rows(scanned_df.select("message_id", *fields), expected)


def test_duplicate_json_key_uses_last_value(spark, tmp_path):
    content = '[{"message_id": 1}, {"message_id": 2, "views": 3, "views": 4}, 5]'
    scanned_df = lake.scan_lake(spark, write_tree(tmp_path, {"day/a.json": content}))
    assert_rows(scanned_df.select("message_id", "views"), [(1, 0), (2, 4)])


def test_stringified_json_object_is_not_parsed_as_record(spark, tmp_path):
    json_array = json.dumps(
        [json.dumps(make_record(1)), "{{", make_record(2, message_text='{"a": "{"}')]
    )
    content = json_array.replace("[", '["\\u007b}", ', 1)
    scanned_df = lake.scan_lake(spark, write_tree(tmp_path, {"day/a.json": content}))
    assert_rows(scanned_df.select("record_index", "message_text"), [(3, '{"a": "{"}')])


def test_write_lake_preserves_existing_records_and_files(spark, tmp_path):
    existing_files = {
        "2026-03-30/shop.json": [make_record(1, views=1)],
        "2026-03-29/shop.json": [make_record(2)],
    }
    files_before = read_lake_data_files(write_tree(tmp_path, existing_files))
    records_df = make_lake_records(
        spark,
        make_lake_record_row(1, 1),
        make_lake_record_row(3, 2, views=3),
        make_lake_record_row(2, 2, views=2),
    )
    assert [lake.write_lake(records_df, str(tmp_path)) for _ in range(2)] == [1, 0]
    assert read_lake_data_files(tmp_path).items() >= files_before.items()
    expected = [("2026-03-30", 1, 1), ("2026-03-30", 2, 2), ("2026-03-29", 2, 0)]
    assert_rows(read_lake_columns(spark, tmp_path, "views"), expected)


def test_files_are_utf8_arrays_with_explicit_nulls(spark, tmp_path):
    lake.write_lake(
        make_lake_records(spark, make_lake_record_row(1, 1, message_text="ጤና")),
        str(tmp_path),
    )
    ((path, content),) = read_lake_data_files(tmp_path).items()
    assert path.startswith("2026-03-30/shop.") and "ጤና".encode() in content
    nulls = dict.fromkeys(["has_media", "image_path", "views", "forwards", "replies"])
    assert json.loads(content) == [make_record(1, message_text="ጤና", **nulls)]


def test_write_lake_is_noop_without_valid_records(spark, tmp_path):
    assert (
        lake.write_lake(
            make_lake_records(spark, make_lake_record_row(1, 0)), str(tmp_path / "lake")
        )
        == 0
    )
    assert not (tmp_path / "lake").exists()


def test_large_partition_is_split_into_bounded_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lake, "RECORDS_PER_FILE", 50)
    lake.write_lake(
        make_lake_records(spark, *(make_lake_record_row(n, n) for n in range(1, 501))),
        str(tmp_path),
    )
    record_counts = [
        len(json.loads(content)) for content in read_lake_data_files(tmp_path).values()
    ]
    assert (len(record_counts), sum(record_counts)) == (10, 500) and max(
        record_counts
    ) < 100


def test_snapshot_replaces_only_its_day_and_channels(spark, tmp_path):
    unchanged_files = {
        "2026-04-01/shop2.json": [make_record(3)],
        "2026-03-31/shop.json": [make_record(4)],
    }
    replaced_files = {
        "2026-04-01/shop.json": [make_record(1)],
        "2026-04-01/shop.1.json": [make_record(2)],
    }
    write_tree(tmp_path, {**unchanged_files, **replaced_files})
    assert (
        lake.write_snapshot(
            make_lake_records(spark, make_lake_record_row(1, 5)), str(tmp_path), NOW
        )
        == 1
    )
    assert_rows(
        read_lake_columns(spark, tmp_path),
        [("2026-04-01", 5), ("2026-04-01", 3), ("2026-03-31", 4)],
    )


def test_snapshot_is_partitioned_by_utc_date(spark, tmp_path):
    records_df = make_lake_records(spark, make_lake_record_row(1, 1))
    lake.write_snapshot(
        records_df, str(tmp_path), parse_timestamp("2026-04-01T01:00+03:00")
    )
    (path,) = read_lake_data_files(tmp_path)
    assert path.startswith("2026-03-31/shop.")


def test_files_with_unescaped_channel_names_are_merged_and_replaced(spark, tmp_path):
    channels = ["my.shop", "my shop", "ጤና"]
    files = {
        f"2026-03-30/{name}.json": [make_record(1, channel_name=name)]
        for name in [*channels, "my"]
    }
    root = write_tree(
        tmp_path, files | {"2026-03-30/ጤና.2.json": [make_record(2, channel_name="ጤና")]}
    )
    duplicates = [
        make_lake_record_row(0, 2, channel_name="ጤና"),
        *(make_lake_record_row(1, 1, channel_name=name) for name in channels),
    ]
    assert lake.write_lake(make_lake_records(spark, *duplicates), root) == 0
    snapshot_df = make_lake_records(
        spark, *(make_lake_record_row(1, 3, channel_name=name) for name in channels)
    )
    lake.write_snapshot(snapshot_df, root, parse_timestamp("2026-03-30"))
    expected = [(1, "my"), *((3, name) for name in channels)]
    assert_rows(
        read_lake_columns(spark, root, "channel_name").drop("lake_day"), expected
    )


@pytest.mark.parametrize(
    "channel, left", [("shop", [1]), ("shop.1", [2]), ("shop.2", [1, 2])]
)
def test_numbered_file_channel_is_resolved_from_its_records(
    spark, tmp_path, channel, left
):
    files = {
        "shop.1.json": [make_record(1, channel_name="shop.1")],
        "shop.2.json": [make_record(2)],
    }
    write_tree(tmp_path / "2026-04-01", files)
    lake.write_snapshot(
        make_lake_records(spark, make_lake_record_row(1, 3, channel_name=channel)),
        str(tmp_path),
        NOW,
    )
    assert_rows(read_lake_columns(spark, tmp_path).drop("lake_day"), zip([*left, 3]))


def test_json_numbers_are_preserved_verbatim_and_not_cast_to_strings(spark, tmp_path):
    json_objects = [
        '{"message_id":1,"price":12345678901234567.89,"more":[-0.10,1E+2],"message_text":"1.50"}',
        '{"message_id":2,"message_text":1e400,"note":"a \\"2.5\\" \\\\","views":2.0}',
        f'{{"message_id":3,"views":{"9" * 1200}}}',
    ]
    invalid_files = {"day/b.json": "[{1.5: 2}]", "day/c.json": "[01.5]"}
    root = write_tree(
        tmp_path, {"day/a.json": f"[{', '.join(json_objects)}]", **invalid_files}
    )
    scanned_df = lake.scan_lake(spark, root).orderBy("message_id")
    assert [
        (row.message_text, row.views, row.raw_data) for row in scanned_df.collect()
    ] == list(zip(["1.50", None, ""], [0, None, None], json_objects))
    assert_rows(
        lake.find_corrupt_lake_files(spark, root).select("problem"),
        [("invalid_json",)] * 2,
    )


def test_scan_lake_date_uses_inventory_without_listing(spark, tmp_path, monkeypatch):
    files = {
        "2026-03-30/a.json": [make_record(1)],
        "2026-03-31/a.json": [make_record(2)],
    }
    root = write_tree(tmp_path, files)
    inventory_df = file_tree.list_files(spark, root)
    monkeypatch.delattr(file_tree, "_walk")
    scanned_df = lake.scan_lake_date(spark, root, "2026-03-30", inventory_df)
    assert_rows(scanned_df.select("message_id"), [(1,)])
