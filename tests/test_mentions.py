"""Tests that compare materialized product mention aggregates with a full scan of the messages."""

import pytest

from shelfwatch.operators.products import mention_sums, top_products
from shelfwatch.plans import load
from shelfwatch.plans.mentions import get_current_mention_sums, refresh_product_mentions
from shelfwatch.plans.reporting import run_report
from shelfwatch.queries.defaults import create_warehouse
from shelfwatch.sources.dataset import read_table
from shelfwatch.sources.tables import NULL_DAY_PARTITION
from shelfwatch.vocabulary import PRODUCTS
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
from tests.faults import stopped_before_writing
from tests.scans import list_data_folders


@pytest.fixture
def summed(spark, warehouse):
    messages = [
        make_message(1, "cream", message_date=parse_timestamp("2026-03-01"), views=5),
        make_message(
            2,
            "Serum, cream",
            message_date=parse_timestamp("2026-03-02"),
            views=None,
            forwards=-2,
        ),
        make_message(3, "omega", message_date=None),
        make_message(
            4, "lotion", message_date=parse_timestamp("2026-03-04"), views=None
        ),
    ]
    warehouse.table("raw_messages").overwrite(
        make_dataframe(spark, "raw_messages", messages)
    )
    refresh_product_mentions(warehouse, PRODUCTS)
    return warehouse


def upsert(warehouse, *records):
    load.upsert_records(
        warehouse, make_dataframe(warehouse.spark, "lake_records", records)
    )


def verify_report_and_get_scanned_files(warehouse, **parameters):
    """Assert that the report matches a full scan, then return the message files it reads."""
    report_df = run_report(warehouse, "top_products", NOW, **parameters).rows
    messages_df = warehouse.read(warehouse.reported_messages())
    expected_df = top_products(messages_df, **parameters)
    assert (
        report_df.dtypes == expected_df.dtypes
        and report_df.collect() == expected_df.collect()
    )
    return set(report_df.inputFiles()) & set(messages_df.inputFiles())


def assert_mention_sums_up_to_date(warehouse):
    expected_df = mention_sums(warehouse.read("raw_messages"))
    assert_rows(warehouse.read("mention_sums"), expected_df.collect())


def test_report_matches_full_scan_after_upsert_without_reading_messages(spark, awkward):
    warehouse = create_warehouse(spark, awkward, "raw_messages")
    refresh_product_mentions(warehouse, PRODUCTS)
    load.upsert_records(warehouse, read_table(spark, awkward, "lake_records"))
    for parameters in (
        {},
        {"channel": "quelvora_pharma", "limit": 2},
        {"channel": "nobody"},
    ):
        assert not verify_report_and_get_scanned_files(warehouse, **parameters)


def test_aggregates_count_only_latest_message_version(summed):
    sums_table = summed.table("mention_sums")
    upsert(
        summed,
        make_lake_record_row(
            1, 2, message_text="serum", channel_name="", views=2**31 - 1
        ),
        make_lake_record_row(2, 3, message_text="nothing", message_date=None),
        make_lake_record_row(
            3, 4, message_text="LOTION!", message_date="2026-03-04", replies=1
        ),
    )
    assert_mention_sums_up_to_date(summed)
    assert sums_table.pointer().days_changed_after(1) == [
        "2026-03-02",
        "2026-03-30",
        NULL_DAY_PARTITION,
    ]
    folders_before = list_data_folders(summed.folder)
    refresh_product_mentions(summed, PRODUCTS)
    assert list_data_folders(summed.folder) == folders_before


def test_interrupted_update_causes_no_stale_reads_or_double_counting(summed):
    updated_record = make_lake_record_row(
        1, 1, message_text="cream", message_date="2026-03-01", views=9
    )
    with stopped_before_writing("mention_sums"):
        upsert(summed, updated_record)
    assert summed.read("mention_sums").count() == 5
    (scanned_file,) = verify_report_and_get_scanned_files(summed)
    assert "2026-03-01" in scanned_file
    upsert(summed, updated_record)
    assert_mention_sums_up_to_date(summed)
    assert not verify_report_and_get_scanned_files(summed)


def test_refresh_updates_aggregates_after_direct_table_overwrite(spark, summed):
    summed.table("raw_messages").overwrite(
        make_dataframe(spark, "raw_messages", [make_message(9, "vitamin")])
    )
    assert verify_report_and_get_scanned_files(summed)
    refresh_product_mentions(summed, PRODUCTS)
    assert_mention_sums_up_to_date(summed)


def test_aggregates_for_different_product_list_are_not_used(summed):
    assert get_current_mention_sums(summed, ["Cream"]) is None
    assert refresh_product_mentions(summed, ["Cream"]).count() == 2
    assert len(verify_report_and_get_scanned_files(summed)) == 4
    assert not verify_report_and_get_scanned_files(summed, products=["Cream"])


def test_serving_table_maintains_separate_aggregates_from_first_load(
    warehouse, tmp_path
):
    lake_root = str(tmp_path / "lake")
    load.load_serving_table(warehouse, lake_root, NOW)
    refresh_product_mentions(warehouse, PRODUCTS, "serving_messages")
    write_tree(tmp_path / "lake", {"a.json": [make_record(1, message_text="shampoo")]})
    load.load_serving_table(warehouse, lake_root, NOW)
    assert not verify_report_and_get_scanned_files(warehouse)
    assert warehouse.read("serving_mention_sums").first().product == "Shampoo"
