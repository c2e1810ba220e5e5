"""Tests for the load and export jobs. Corrupt files are synthetic."""

from datetime import date, timedelta
from functools import partial

import pytest

from shelfwatch.operators.merges import merge_keep_first
from shelfwatch.plans import load
from shelfwatch.plans.counters import refresh_post_counters
from shelfwatch.session import temporary_scratch
from shelfwatch.sources.dataset import read_table
from shelfwatch.sources.storage import StoragePath
from tests.building import (
    NOW,
    parse_timestamp,
    make_source_post,
    make_dataframe,
    make_message,
    read_tree,
    make_record,
    write_dataset,
    write_tree,
)
from tests.comparing import assert_rows
from tests.faults import stopped_before_writing

LATER = NOW + timedelta(days=1)


def test_load_reports_counts_quarantines_bad_data_and_can_be_rerun(warehouse, tmp_path):
    records = [
        make_record(1, views=1),
        make_record(1, views=2),
        make_record(None),
        make_record(2, channel_name="x" * 101),
    ]
    lake_root = write_tree(
        tmp_path / "lake", {"2026-03-30/a.json": records, "2026-03-30/b.json": "[{"}
    )
    with stopped_before_writing("raw_messages"):
        load.load_messages(warehouse, lake_root, NOW)
    assert warehouse.read("raw_messages").isEmpty()

    report = load.load_messages(warehouse, lake_root, NOW)
    assert (report.records_read, report.records_loaded, report.corrupt_files) == (
        4,
        2,
        1,
    )
    assert_rows(report.rows_per_channel, [("shop", 1)])
    rejected_df = warehouse.read("rejected_lake_records").select(
        "record_index", "reason"
    )
    assert_rows(rejected_df, [(2, "null_id"), (3, "long_channel")])
    expected_unreadable = "raw_messages", "2026-03-30/b.json", "invalid_json", 2
    assert_rows(
        warehouse.read("unreadable_files").drop("modified_at"), [expected_unreadable]
    )

    updated_record = make_record(1, message_date="2026-01-01", views=None)
    write_tree(
        tmp_path / "lake",
        {"2026-03-30/b.json": [updated_record], "2026-03-31/a.json": [make_record(9)]},
    )
    load.load_messages(warehouse, lake_root, LATER, day=date(2026, 3, 30))
    raw_df = warehouse.read("raw_messages").select(
        "message_id", "message_date", "views", "scraped_at"
    )
    assert_rows(raw_df, [(1, parse_timestamp("2026-01-01"), None, NOW)])
    assert warehouse.read("unreadable_files").isEmpty()


def test_missing_lake_loads_nothing_but_creates_the_table(warehouse, tmp_path):
    report = load.load_serving_table(warehouse, str(tmp_path / "missing"), NOW)
    assert (report.records_loaded, report.table_rows) == (0, 0)
    assert warehouse.table("serving_messages").exists()


def test_single_day_load_rewrites_only_affected_partitions(spark, warehouse, tmp_path):
    existing_messages = [
        make_message(day, message_date=parse_timestamp(f"2026-03-{day}"))
        for day in range(20, 31)
    ]
    dataset = write_dataset(tmp_path / "dataset", {"raw_messages": existing_messages})
    lake_root = write_tree(
        tmp_path / "lake", {"2026-03-30/shop.json": [make_record(21), make_record(99)]}
    )
    table = warehouse.adopt("raw_messages", f"{dataset}/raw_messages.parquet").table(
        "raw_messages"
    )
    files_before = read_tree(dataset)
    with temporary_scratch(spark, "test") as scratch_dir:
        load.load_messages(warehouse, lake_root, NOW)
        assert not list(StoragePath(spark, scratch_dir).names())
    assert table.pointer().days_changed_after(1) == ["2026-03-21", "2026-03-30"]
    assert_rows(
        table.read(["2026-03-21", "2026-03-30"]).select("message_id"), zip([21, 30, 99])
    )
    assert read_tree(dataset) == files_before
    with pytest.raises(FileExistsError):
        warehouse.adopt("raw_messages", f"{dataset}/raw_messages.parquet")


def test_counters_from_interrupted_refresh_are_loaded_before_overwrite(
    warehouse, tmp_path
):
    morning = parse_timestamp("2026-03-31 06:00")
    evening = parse_timestamp("2026-03-31 18:00")
    posts = [
        make_source_post(1, 1, views=5, fetched_at=morning),
        make_source_post(2, 2, views=7, fetched_at=evening),
    ]
    posts_df = make_dataframe(warehouse.spark, "source_posts", posts)
    refresh_counters = partial(
        refresh_post_counters, warehouse, posts_df, str(tmp_path / "lake"), limit=1
    )
    with stopped_before_writing("raw_messages"):
        refresh_counters(morning)
    for _ in range(2):
        refresh_counters(evening)
        raw_df = warehouse.read("raw_messages").select(
            "message_id", "views", "scraped_at"
        )
        assert_rows(raw_df, [(1, 5, morning), (2, 7, evening)])
    with pytest.raises(ValueError, match="loaded already"):
        refresh_counters(morning)


def test_keep_first_prefers_existing_then_earliest(spark):
    schema = "id INT, seq INT"
    existing_df = spark.createDataFrame([(1, 9)], schema)
    incoming_df = spark.createDataFrame([(1, 1), (2, 3), (2, 2)], schema)
    assert_rows(
        merge_keep_first(existing_df, incoming_df, ["seq"], ["id"]), [(1, 9), (2, 2)]
    )
