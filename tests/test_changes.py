"""Test that incremental loads prune reads by key and rewrite only changed partitions."""

import json
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import marts
from shelfwatch.operators.key_ranges import compute_key_ranges
from shelfwatch.plans import enrich, load, transform
from shelfwatch.plans.warehouse import MARTS
from shelfwatch.queries.defaults import unique_database_name, create_warehouse
from shelfwatch.sources.dataset import read_table
from shelfwatch.sources.tables import Table
from tests.building import (
    NOW,
    make_lake_record_row,
    parse_timestamp,
    make_dataframe,
    make_message,
    make_record,
    write_tree,
)
from tests.comparing import assert_rows
from tests.scans import (
    list_data_folders,
    scanned_days,
    pushed_filters,
    count_scanned_rows,
)


def ids(spark, values, column_name="message_id"):
    return spark.createDataFrame(
        [(value,) for value in values], f"{column_name} BIGINT"
    )


def make_ten_day_df(spark):
    """Build messages with IDs 100 to 1099, 100 per day for March 1 to 10."""
    messages = [
        make_message(n, message_date=parse_timestamp(f"2026-03-{n // 100:02}"))
        for n in range(100, 1100)
    ]
    return make_dataframe(spark, "raw_messages", messages)


@pytest.mark.parametrize(
    "values, limit, expected",
    [
        ([None], 3, []),
        ([5, 5, None, 9, 7], 3, [(5, 5), (7, 7), (9, 9)]),
        ([-(2**63), 0, 1, 2**63 - 1], 3, [(-(2**63),) * 2, (0, 1), (2**63 - 1,) * 2]),
        (
            [0, 10**12 - 10**6, *range(10**12, 10**12 + 9000)],
            3,
            [(0, 0), (10**12 - 10**6,) * 2, (10**12, 10**12 + 8999)],
        ),
    ],
)
def test_key_ranges_split_at_largest_gaps(spark, values, limit, expected):
    assert compute_key_ranges(ids(spark, values), "message_id", limit) == expected


def test_key_ranges_cover_all_sparse_keys(spark):
    rng = random.Random(1)
    values = [
        rng.randint(-(2**63), 2**63 - 1) >> rng.randrange(60) for _ in range(5000)
    ]
    ranges = compute_key_ranges(ids(spark, values), "message_id")
    assert len(ranges) == 32
    assert all(any(low <= value <= high for low, high in ranges) for value in values)


def test_lookup_prunes_partitions_between_old_and_new_keys(spark, warehouse):
    table = warehouse.table("serving_messages")
    table.overwrite(make_ten_day_df(spark).drop("raw_data"))
    keys_df = ids(spark, [150, *range(1050, 1200)])
    unpruned_df = table.find(keys_df, days=table.pointer().folders)
    assert "GreaterThanOrEqual(message_id,150)" in pushed_filters(unpruned_df)
    messages_read = (
        count_scanned_rows(table.find(keys_df, days=table.pointer().folders))
        - keys_df.count()
    )
    assert messages_read == 200
    matched_df = table.find(keys_df)
    assert matched_df.count() == 51 and scanned_days(matched_df) == {
        "2026-03-01",
        "2026-03-10",
    }


def test_upsert_removes_moved_message_from_old_partition(spark, warehouse, tmp_path):
    table = warehouse.table("serving_messages")
    table.overwrite(make_ten_day_df(spark).drop("raw_data"))
    lake = write_tree(tmp_path / "lake", {"a.json": [make_record(150)]})
    load.load_serving_table(warehouse, lake, NOW)
    assert table.pointer().days_changed_after(1) == ["2026-03-01", "2026-03-30"]
    moved_df = table.read().filter("message_id = 150").select("message_date")
    assert_rows(moved_df, [(parse_timestamp("2026-03-30 12:00"),)])


def test_repeated_upsert_and_mart_refresh_write_nothing(spark, awkward):
    warehouse = create_warehouse(spark, awkward, "raw_messages", "image_detections")
    records_df = read_table(spark, awkward, "lake_records")
    load.upsert_records(warehouse, records_df)
    transform.refresh_marts(warehouse, NOW)
    folders_before = list_data_folders(warehouse.folder)
    load.upsert_records(warehouse, records_df)
    transform.refresh_marts(warehouse, NOW + timedelta(days=1))
    assert list_data_folders(warehouse.folder) == folders_before


def test_lake_reload_rewrites_only_partition_with_changed_raw_data(warehouse, tmp_path):
    records = [
        make_record(day, message_date=f"2026-03-{day}", views=None)
        for day in (10, 11, 12)
    ]
    files = {"day/a.json": [*records, make_record(None)], "day/cut.json": "[{"}
    lake = write_tree(tmp_path / "lake", files)
    load.load_messages(warehouse, lake, NOW)
    folders_before = list_data_folders(warehouse.folder)
    load.load_messages(warehouse, lake, NOW + timedelta(days=1))
    assert list_data_folders(warehouse.folder) == folders_before

    table = warehouse.table("raw_messages")
    writes_before = table.pointer().writes
    write_tree(tmp_path / "lake", {"day/b.json": [records[1] | {"extra": 1}]})
    report = load.load_messages(warehouse, lake, NOW)
    assert (report.changed_days, report.table_rows) == ([("2026-03-11", 1, 1)], 3)
    assert table.pointer().days_changed_after(writes_before) == ["2026-03-11"]


def test_change_detection_counts_duplicate_rows(spark, tmp_path):
    def make_df(*labels):
        return spark.createDataFrame(
            [(1, label) for label in labels], "id BIGINT, label STRING"
        )

    table = Table(spark, str(tmp_path / "things"))
    table.overwrite(make_df("a", "a", None))
    table.replace(make_df(None, "a", "a"), ids(spark, [1], "id"))
    assert table.pointer().days_changed_after(1) == []
    table.replace(make_df(None, None, "a", "a"), ids(spark, [1], "id"))
    assert_rows(table.read(), [(1, None), (1, None), (1, "a"), (1, "a")])


def test_detections_are_looked_up_by_image_number(spark, warehouse, tmp_path):
    paths_by_day = {
        1: ["images\\shop\\7.jpg", "images/stall/7.jpg"],
        2: ["images/shop/8.jpg"],
    }
    paths_by_day[3] = ["images\\shop/cover.png"]
    existing_rows = [
        {
            "detection_id": 10 * day + i,
            "image_path": path,
            "processed_at": parse_timestamp(f"2026-03-0{day}"),
        }
        for day in paths_by_day
        for i, path in enumerate(paths_by_day[day])
    ]
    table = warehouse.table("image_detections")
    table.overwrite(make_dataframe(spark, "image_detections", existing_rows))
    assert "image_number,7)" in pushed_filters(
        table.find(ids(spark, [7], "image_number"))
    )

    results = [
        {"image_path": path} for path in ("images/shop/7.jpg", "images/shop/cover.png")
    ]
    export_dir = write_tree(tmp_path / "export", {"results.json": json.dumps(results)})
    for _ in range(2):
        enrich.load_detections(warehouse, f"{export_dir}/results.json", NOW)
    assert table.pointer().days_changed_after(1) == [
        "2026-03-01",
        "2026-03-03",
        "2026-04-01",
    ]
    expected = [
        (11, paths_by_day[1][1]),
        (20, paths_by_day[2][0]),
        (33, "images/shop/7.jpg"),
    ]
    actual_df = table.read().select("detection_id", "image_path")
    assert_rows(actual_df, [*expected, (34, "images/shop/cover.png")])


@pytest.mark.parametrize(
    "faulty",
    ["channels_of_days", "dates_of_channels", "fct_messages", "fct_image_detections"],
)
def test_failure_in_any_mart_leaves_all_marts_unchanged(
    spark, warehouse, monkeypatch, faulty
):
    raw_table = warehouse.table("raw_messages")
    original_builder = getattr(marts, faulty)
    raw_table.overwrite(make_dataframe(spark, "raw_messages", [make_message(1)]))
    transform.refresh_marts(warehouse, NOW)
    pointers_before = [warehouse.table(name).pointer() for name in MARTS]
    raw_table.overwrite(
        make_dataframe(spark, "raw_messages", [make_message(2, channel_name="new")])
    )
    detections_df = make_dataframe(
        spark, "image_detections", [{"detection_id": 1, "processed_at": NOW}]
    )
    warehouse.table("image_detections").overwrite(detections_df)

    def failing_builder(*args):
        df = original_builder(*args)
        last_field = df.schema[-1]
        return df.withColumn(
            last_field.name,
            F.raise_error(F.lit("on purpose")).cast(last_field.dataType),
        )

    monkeypatch.setattr(marts, faulty, failing_builder)
    with pytest.raises(Exception, match="on purpose"):
        transform.build_star_schema(warehouse, unique_database_name(), NOW)
    assert [warehouse.table(name).pointer() for name in MARTS] == pointers_before


def test_dimensions_are_committed_before_facts(spark, warehouse, monkeypatch):
    committed_tables = []
    original_switch = Table.switch
    monkeypatch.setattr(
        Table,
        "switch",
        lambda *args: (committed_tables.append(args[0]), original_switch(*args)),
    )
    for message_id in (1, 2):
        load.upsert_records(
            warehouse,
            make_dataframe(
                spark, "lake_records", [make_lake_record_row(1, message_id)]
            ),
        )
        transform.refresh_marts(warehouse, NOW)
    assert [table.name for table in committed_tables if table.name in MARTS] == [
        *MARTS,
        *MARTS,
    ]
