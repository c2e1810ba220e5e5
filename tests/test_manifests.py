"""Tests for lake writes, counter refreshes and ingestion using manifests and notifications instead of listings."""

import json
import os
import shutil
from functools import partial
from unittest.mock import Mock

import pytest

from shelfwatch.cli import main
from shelfwatch.plans.counters import refresh_post_counters
from shelfwatch.sources import file_tree, lake, manifests
from shelfwatch.sources.manifests import Manifests
from shelfwatch.sources.notifications import parse_notifications, stream_notifications
from shelfwatch.streaming import ingest
from shelfwatch.streaming.runner import StreamOptions
from tests.building import (
    NOW,
    make_lake_record_row,
    parse_timestamp,
    make_source_post,
    make_dataframe,
    make_record,
    write_tree,
)
from tests.comparing import assert_rows
from tests.faults import stopped_before_writing

DAY = "2026-03-30"
OPTIONS = StreamOptions(state_partitions=2)


def spy(monkeypatch, module, name):
    mock = Mock(wraps=getattr(module, name))
    monkeypatch.setattr(module, name, mock)
    return mock


@pytest.fixture
def listings(monkeypatch):
    return spy(monkeypatch, file_tree, "list_folders")


@pytest.fixture
def parsings(monkeypatch):
    return spy(monkeypatch, lake, "parse_lake")


@pytest.fixture
def root(tmp_path):
    return tmp_path / "lake [1]"


def write_messages(spark, root, *message_ids):
    records = [
        make_lake_record_row(index, message_id)
        for index, message_id in enumerate(message_ids)
    ]
    return lake.write_lake(make_dataframe(spark, "lake_records", records), str(root))


def crash_before_manifest_write(action):
    """Run the action, simulating a crash after it writes its files but before it updates the manifest."""

    def fail_manifest_write(self, files, days):
        files.collect()
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setattr(Manifests, "note", fail_manifest_write)
        action()


def created(key, time="2026-03-30T12:00:00.000Z", event="ObjectCreated:Put"):
    """Return a synthetic S3 event notification as JSON."""
    record = {
        "eventName": event,
        "eventTime": time,
        "s3": {"object": {"key": key, "size": 9}},
    }
    return json.dumps({"Records": [record]})


def test_lake_writes_do_not_list_or_parse_previously_written_files(
    spark, root, listings, parsings
):
    assert [write_messages(spark, root, *ids) for ids in ([1, 2], [2, 3], [1, 3])] == [
        2,
        1,
        0,
    ]
    lake.write_snapshot(
        make_dataframe(spark, "lake_records", [make_lake_record_row(1, 3)]),
        str(root),
        parse_timestamp(DAY),
    )
    assert write_messages(spark, root, 1, 3) == 1
    manifest_entries_df = lake.list_lake(spark, str(root), DAY)
    assert not listings.called and not parsings.called
    assert_rows(
        manifest_entries_df, lake.list_lake(spark, str(root), recursive=True).collect()
    )


def test_external_file_is_detected_and_parsed_once_per_version(spark, root, parsings):
    write_messages(spark, root, 1)
    write_tree(root, {f"{DAY}/shop.json": [make_record(2)]})
    assert [
        write_messages(spark, root, 1, 2),
        write_messages(spark, root, 2),
        parsings.call_count,
    ] == [0, 0, 1]
    write_tree(root, {f"{DAY}/shop.json": [make_record(33)]})
    assert [write_messages(spark, root, 2, 33), parsings.call_count] == [1, 2]


def test_interrupted_write_recovers_with_one_listing_and_no_duplicates(
    spark, root, listings
):
    write_messages(spark, root, 1)
    crash_before_manifest_write(lambda: write_messages(spark, root, 2))
    assert [
        write_messages(spark, root, 1, 2, 3),
        write_messages(spark, root, 2),
        listings.call_count,
    ] == [1, 0, 1]
    assert_rows(lake.read_lake(spark, str(root)).select("message_id"), zip([1, 2, 3]))


@pytest.mark.parametrize("removed", [DAY, f"{DAY}/*"])
def test_externally_deleted_records_are_rewritten(spark, root, removed):
    records_df = make_dataframe(
        spark,
        "lake_records",
        [make_lake_record_row(1, 1), make_lake_record_row(2, 2, message_date=None)],
    )
    lake.write_lake(records_df, str(root))
    (path,) = root.glob(removed)
    (shutil.rmtree if path.is_dir() else os.remove)(path)
    assert [write_messages(spark, root, 3), lake.write_lake(records_df, str(root))] == [
        1,
        1,
    ]


def test_manifests_are_compacted_when_over_daily_limit(
    spark, root, listings, monkeypatch
):
    monkeypatch.setattr(manifests, "MANIFESTS_PER_DAY", 2)
    assert [write_messages(spark, root, *range(1, stop)) for stop in (2, 3, 4)] == [
        1,
        1,
        1,
    ]
    counts_df = lake.get_lake_counts(spark, str(root))
    assert_rows(counts_df, [(DAY, "shop", 3, 3)])
    assert (
        len({os.path.dirname(file) for file in counts_df.inputFiles()}) == 2
        and not listings.called
    )


def test_counter_refresh_lists_its_partition_only_after_a_crash(
    spark, warehouse, root, listings
):
    times = [
        parse_timestamp(f"{DAY} 06:00"),
        parse_timestamp(f"{DAY} 12:00"),
        parse_timestamp(f"{DAY} 15:00"),
        parse_timestamp(f"{DAY} 18:00"),
        NOW,
    ]
    posts = [make_source_post(n, n, fetched_at=time) for n, time in enumerate(times, 1)]
    posts_df = make_dataframe(spark, "source_posts", posts)
    refresh_counters = partial(
        refresh_post_counters, warehouse, posts_df, str(root), limit=1
    )
    refresh_counters(times[0])
    refresh_counters(times[1])
    crash_before_manifest_write(lambda: refresh_counters(times[2]))
    assert not listings.called
    refresh_counters(times[3])
    assert listings.called
    listings.reset_mock()
    refresh_counters(times[4])
    assert not listings.called
    loaded_df = warehouse.read("raw_messages").select("message_id", "scraped_at")
    assert_rows(loaded_df, enumerate(times, 1))


def test_parses_s3_and_gcs_notifications(spark):
    gcs_object = {
        "name": "lake/day/ጤና.json",
        "size": "7",
        "updated": "2026-03-30T15:00:00+03:00",
    }
    messages = [
        created("lake/day/my+shop%2B.json"),
        json.dumps(
            {"Type": "Notification", "Message": created("lake/day/wrapped.json")}
        ),
        json.dumps(gcs_object),
        created("lake/day/gone.json", event="ObjectRemoved:Delete"),
        created("lakes/day/elsewhere.json"),
        created("lake/day/%zz.json"),
        '{"Event": "s3:TestEvent"}',
        "{",
        None,
    ]
    files_df = parse_notifications(
        spark.createDataFrame(zip(messages), "value STRING"), "/lake/"
    )
    expected = [("day/my shop+.json", 9), ("day/wrapped.json", 9), ("day/ጤና.json", 7)]
    assert_rows(
        files_df, [(*file, parse_timestamp(f"{DAY} 12:00")) for file in expected]
    )


def test_notification_ingest_backfills_once_and_reads_each_file_once(
    spark, warehouse, root, tmp_path, listings, monkeypatch
):
    backfill_spy, read_spy = (
        spy(monkeypatch, ingest, name) for name in ("announce_files", "read_files")
    )

    def run_ingest(**event_batches):
        events_dir = write_tree(
            tmp_path / "events",
            {name: "\n".join(events) for name, events in event_batches.items()},
        )
        notifications_df = stream_notifications(spark, events_dir)
        ingest.ingest_incremental(
            warehouse, str(root), options=OPTIONS, notifications=notifications_df
        ).awaitTermination()

    write_tree(
        root, {"day/old.json": [make_record(1, views=1), make_record(2, views=1)]}
    )
    os.utime(
        root / "day/old.json", (parse_timestamp("2020-01-01T00:00Z").timestamp(),) * 2
    )
    run_ingest()
    write_tree(
        root,
        {
            "day/new.json": [make_record(2, views=2)],
            "../outside.json": [make_record(9)],
        },
    )
    object_keys = (
        "day/new.json",
        "day/new.json",
        "day/gone.json",
        "../outside.json",
        "day/notes.txt",
    )
    with stopped_before_writing("ingest_positions"):
        run_ingest(first=map(created, object_keys))
    run_ingest()
    read_spy.reset_mock()
    run_ingest(again=[created("day/new.json")])

    assert (backfill_spy.call_count, listings.call_count, read_spy.call_count) == (
        1,
        1,
        0,
    )
    messages_df = warehouse.read("raw_messages").select(
        "message_id", "views", "scraped_at"
    )
    assert_rows(
        messages_df,
        [(1, 1, parse_timestamp("2020-01-01")), (2, 2, parse_timestamp("2020-01-01"))],
    )
    unreadable_df = warehouse.read("unreadable_files").select("file_path", "problem")
    assert_rows(unreadable_df, [("day/gone.json", "missing")])


def test_streaming_ingest_discovers_files_from_manifests(
    spark, warehouse, root, listings
):
    options = StreamOptions(every="100 milliseconds", state_partitions=2)
    notifications_df = Manifests(spark, str(root)).stream()
    query = ingest.ingest_incremental(
        warehouse,
        str(root),
        options=options,
        watch=False,
        notifications=notifications_df,
    )
    try:
        for count in (1, 2):
            write_messages(spark, root, count)
            query.processAllAvailable()
            assert warehouse.read("raw_messages").count() == count
    finally:
        query.stop()
    assert not listings.called


def test_ingest_command_accepts_an_inventory(
    spark, warehouse, root, tmp_path, listings
):
    inventory_path = str(tmp_path / "inventory")
    write_tree(root, {"day/a.json": [make_record(1)]})
    file_tree.list_files(spark, str(root)).write.parquet(inventory_path)
    listings.reset_mock()
    main(
        [
            "ingest",
            "--lake",
            str(root),
            "--warehouse",
            warehouse.folder,
            "--inventory",
            inventory_path,
        ]
    )
    assert warehouse.read("raw_messages").count() == 1 and not listings.called
