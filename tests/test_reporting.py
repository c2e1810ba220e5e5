"""Tests for the report job."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfwatch.cli import main
from shelfwatch.plans.reporting import run_report
from shelfwatch.plans.serving import LOAD_SUMMARY_REPORTS, serve_reports_from_lake
from shelfwatch.plans.warehouse import Warehouse
from shelfwatch.sources import tables
from tests.building import (
    NOW,
    parse_timestamp,
    make_dataframe,
    make_message,
    read_tree,
    make_record,
    write_tree,
)
from tests.scans import scanned_days, count_scanned_rows


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    messages = [
        make_message(1, "cream", views=1, message_date=parse_timestamp("2026-03-20")),
        make_message(
            2, "cream serum", views=None, has_media=True, channel_name="stall"
        ),
        make_message(3, "CREAM", views=7),
    ]
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("stored")))
    warehouse.table("raw_messages").overwrite(
        make_dataframe(spark, "raw_messages", messages)
    )
    return warehouse


@pytest.mark.parametrize(
    "name, parameters, column, expected",
    [
        ("top_products", {"channel": None}, "product", ["Cream", "Serum"]),
        ("top_products", {"channel": "shop", "limit": 50}, "mentions", [2]),
        ("top_products", {"channel": "nobody"}, "product", []),
        ("search_messages", {"query": "cre_m"}, "message_id", [3, 1, 2]),
        ("daily_trends", {}, "messages", [2]),
        ("daily_trends", {"days": 12}, "messages", [1, 2]),
        ("channel_activity", {"channel": "shop", "days": 30}, "avg_views", [7, 1]),
        ("channel_activity", {}, "total_messages", [3]),
        ("visual_by_channel", {}, "channel_name", ["stall", "shop"]),
        (
            "channel_daily_activity",
            {"channel": "shop", "days": 12},
            "avg_views",
            [7, 1],
        ),
        ("channel_activity_summary", {"channel": "shop"}, "overall_avg_views", [4]),
        ("channel_summary", {}, "channel_name", ["shop", "stall"]),
        ("most_viewed", {}, "message_id", [3, 1, 2]),
    ],
)
def test_reports_return_ordered_rows_and_are_read_only(
    stored, name, parameters, column, expected
):
    files_before = read_tree(stored.folder)
    result = run_report(stored, name, NOW, **parameters)
    assert (
        result.status == "ok"
        and [row[column] for row in result.rows.collect()] == expected
    )
    assert read_tree(stored.folder) == files_before


@pytest.mark.parametrize(
    "name, parameters, status, reason",
    [
        ("best_prices", {}, "invalid", "no report"),
        ("top_products", {"limit": 51}, "invalid", "from 1 to 50"),
        ("top_products", {"limit": "3"}, "invalid", "type int"),
        ("message_stats", {"days": 7}, "invalid", "takes no days"),
        ("search_messages", {}, "invalid", "needs a query"),
        ("channel_activity", {"channel": "Shop", "days": 0}, "invalid", "from 1 to 30"),
        ("channel_activity", {"channel": "Shop"}, "not_found", "no channel"),
        ("channel_activity_summary", {"channel": "Shop"}, "not_found", "no channel"),
        ("message_stats", {"source": "dim_dates"}, "invalid", "no table of messages"),
    ],
)
def test_invalid_requests_are_rejected_with_a_reason(
    stored, name, parameters, status, reason
):
    result = run_report(stored, name, NOW, **parameters)
    assert (result.status, result.rows) == (status, None) and reason in result.reason


def test_missing_detections_are_logged_but_missing_warehouse_raises(
    stored, warehouse, caplog
):
    assert run_report(stored, "image_analysis", NOW).rows.isEmpty()
    assert "no detection table" in caplog.text
    with pytest.raises(FileNotFoundError):
        run_report(warehouse, "image_analysis", NOW)


def test_reports_require_only_serving_table_and_reflect_latest_load(
    warehouse, tmp_path
):
    lake = write_tree(
        tmp_path / "lake", {"a/b/c.json": [make_record(1, views=2)], "cut.json": "[{"}
    )
    serving_result = serve_reports_from_lake(
        warehouse, lake, NOW, [("daily_trends", {"days": 0})]
    )
    assert (serving_result.load.records_loaded, serving_result.load.corrupt_files) == (
        1,
        1,
    )
    statuses = [(name, result.status) for name, result in serving_result.answers]
    assert statuses == [
        *((name, "ok") for name in LOAD_SUMMARY_REPORTS),
        ("daily_trends", "invalid"),
    ]
    assert not warehouse.table("raw_messages").exists()

    write_tree(
        tmp_path / "lake",
        {"d.json": [make_record(1, views=4), make_record(2, views=8)]},
    )
    main(["mentions", "--warehouse", warehouse.folder])
    main(["load-serving", "--lake", lake, "--warehouse", warehouse.folder])
    stats = run_report(warehouse.ensure_tables(), "message_stats", NOW).rows.first()
    assert (stats.total_messages, stats.average_views) == (2, 6)
    assert (
        run_report(warehouse, "message_stats", NOW, "raw_messages").rows.first()[0] == 0
    )


@pytest.mark.parametrize(
    "name, parameters",
    [("daily_trends", {}), ("channel_daily_activity", {"channel": "shop"})],
)
def test_period_report_prunes_earlier_day_partitions(
    spark, warehouse, name, parameters
):
    timestamps = [
        None,
        parse_timestamp("2026-03-24 23:59:59.999999"),
        parse_timestamp("2026-03-25"),
        parse_timestamp("2027-01-01"),
    ]
    messages = [
        make_message(message_id, message_date=timestamp)
        for message_id, timestamp in enumerate(timestamps)
    ]
    warehouse.table("raw_messages").overwrite(
        make_dataframe(spark, "raw_messages", messages)
    )
    report_df = run_report(
        warehouse, name, parse_timestamp("2026-04-02T01:00+03:00"), **parameters
    ).rows
    assert (
        scanned_days(report_df) == {"2026-03-25", "2027-01-01"}
        and report_df.count() == 2
    )


def test_channel_report_skips_row_groups_of_other_channels(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 64 << 10)
    message_id = F.explode(F.sequence(F.lit(1), F.lit(40_000)).cast("array<long>"))
    messages_df = (
        make_dataframe(spark, "raw_messages", [make_message(0)])
        .withColumn("message_id", message_id)
        .withColumn("channel_name", F.expr("concat('shop', message_id % 50)"))
        .withColumn("message_text", F.expr("md5(string(message_id))"))
    )
    warehouse.table("raw_messages").overwrite(messages_df)
    assert len(list(Path(warehouse.folder).glob("raw_messages/data/*/day=*/*"))) == 1
    for name in (
        "channel_daily_activity",
        "channel_activity_summary",
        "channel_activity",
    ):
        report_df = run_report(warehouse, name, NOW, channel="shop25").rows
        assert 800 <= count_scanned_rows(report_df) < 4000 and 800 in tuple(
            report_df.first()
        )
