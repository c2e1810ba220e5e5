"""Tests comparing streams with batch SQL after out-of-order input, mid-batch crashes and restarts."""

import os
import random
from contextlib import nullcontext
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from shelfwatch.queries.defaults import create_warehouse
from shelfwatch.sources.dataset import TABLES, read_table
from shelfwatch.sources.lake import read_lake, write_snapshot
from shelfwatch.streaming import ingest, landing, monitors, rollups
from shelfwatch.streaming.runner import StreamOptions
from tests.awkward import generate_edge_case_tables
from tests.building import (
    NOW,
    make_lake_record_row,
    make_arrow_table,
    parse_timestamp,
    make_source_post,
    found,
    make_dataframe,
    make_record,
    write_dataset,
    write_tree,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.faults import stopped_before_writing

OPTIONS = StreamOptions(state_partitions=2)


class StreamInputDir:
    """Input directory for a file stream that reads one file per micro-batch."""

    def __init__(self, spark, base_dir: Path, table: str):
        self.folder, self.table = base_dir / table, table
        self.folder.mkdir()
        reader = spark.readStream.schema(TABLES[table]).option("maxFilesPerTrigger", 1)
        self.stream = reader.parquet(str(self.folder))

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        temp_file = self.folder / "_draft"
        pq.write_table(make_arrow_table(self.table, rows), temp_file)
        temp_file.rename(self.folder / f"{file_index}.parquet")


def wait_for_batch(query, batch_id, timeout_seconds=120):
    for _ in range(timeout_seconds):
        if any(
            progress.batchId == batch_id and progress.numInputRows
            for progress in query.recentProgress
        ):
            return
        query.awaitTermination(1)
    pytest.fail(f"batch {batch_id} did not finish")


def shuffle_and_split(table):
    rows = generate_edge_case_tables()[table]
    random.Random(1).shuffle(rows)
    return rows[::2], rows[1::2]


def run_with_crash_and_replay(
    spark, base_dir, input_tables, start_query, failing_table
):
    """Run two batches, crash the second before it writes to `failing_table`, then replay it."""
    input_dirs = [StreamInputDir(spark, base_dir, table) for table in input_tables]
    for batch_index, fault_context in enumerate(
        [nullcontext(), stopped_before_writing(failing_table)]
    ):
        for input_dir in input_dirs:
            input_dir.deliver(shuffle_and_split(input_dir.table)[batch_index])
        with fault_context:
            start_query(
                *(input_dir.stream for input_dir in input_dirs)
            ).awaitTermination()
    start_query(*(input_dir.stream for input_dir in input_dirs)).awaitTermination()


# Query name -> (job, input tables, result table, last table written).
JOBS = {
    "stream_channel_activity": (
        rollups.track_channel_activity,
        ["source_posts"],
        "channel_activity",
        "latest_posts",
    ),
    "stream_enrich_images": (
        rollups.track_image_results,
        ["detector_outputs"],
        "image_report",
        "enriched_images",
    ),
    "stream_product_mentions": (
        monitors.track_product_mentions,
        ["source_posts"],
        "product_mentions",
        "product_mentions",
    ),
    "stream_latest_prices": (
        monitors.track_latest_prices,
        ["source_posts"],
        "latest_prices",
        "latest_prices",
    ),
    "stream_posting_sessions": (
        monitors.track_posting_sessions,
        ["source_posts"],
        "posting_sessions",
        "posting_sessions",
    ),
    "stream_photo_arrivals": (
        monitors.track_photo_arrivals,
        ["source_posts", "image_files"],
        "photo_arrivals",
        "photo_arrivals",
    ),
    "stream_load_monitor": (
        monitors.track_load_quality,
        ["lake_records"],
        "load_quality",
        "load_quality",
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_after_out_of_order_input_and_crash(
    spark, awkward, tmp_path, name
):
    job, input_tables, result_table, last_written_table = JOBS[name]
    warehouse = create_warehouse(spark, awkward, "raw_messages")

    def start_query(*streams):
        return job(warehouse, *streams, options=OPTIONS)

    run_with_crash_and_replay(
        spark, tmp_path, input_tables, start_query, last_written_table
    )
    assert_matches_sql(
        warehouse.read(result_table).drop("posts_with_views"), name, awkward
    )


def test_landed_posts_match_sql_after_out_of_order_input_and_crash(
    spark, warehouse, awkward, tmp_path
):
    lake = str(tmp_path / "lake")

    def start_query(fetches_df):
        return landing.land_posts(warehouse, fetches_df, lake)

    run_with_crash_and_replay(
        spark, tmp_path, ["source_posts"], start_query, "first_posts"
    )
    assert_matches_sql(read_lake(spark, lake), "stream_land_posts", awkward)


def test_ingest_applies_snapshots_and_lists_lake_once_per_start(
    warehouse, tmp_path, monkeypatch
):
    lake = str(tmp_path / "lake")
    list_lake_spy = Mock(wraps=ingest.list_lake)
    monkeypatch.setattr(ingest, "list_lake", list_lake_spy)
    for hour, views_by_id in [(6, {1: 10}), (12, {1: 50, 2: 5}), (18, {1: 10, 2: 5})]:
        records = [
            make_lake_record_row(1, message_id, views=count)
            for message_id, count in views_by_id.items()
        ]
        snapshot_df = make_dataframe(warehouse.spark, "lake_records", records)
        write_snapshot(snapshot_df, lake, NOW.replace(hour=hour))
        ingest.ingest_incremental(warehouse, lake).awaitTermination()
        assert_rows(
            warehouse.read("raw_messages").select("message_id", "views"),
            views_by_id.items(),
        )
    assert list_lake_spy.call_count == 3
    assert_rows(
        read_lake(warehouse.spark, lake).select("message_id", "views"),
        views_by_id.items(),
    )


def test_ingest_orders_by_modification_time_and_accepts_old_files(warehouse, tmp_path):
    lake = tmp_path / "lake"
    for name, views, modified_at in [
        ("a", 2, "2026-03-08T02:30Z"),
        ("b", 1, "2020-01-01T00:00Z"),
    ]:
        write_tree(lake, {f"day/{name}.json": [make_record(1, views=views)]})
        os.utime(
            lake / f"day/{name}.json", (parse_timestamp(modified_at).timestamp(),) * 2
        )
        ingest.ingest_incremental(warehouse, str(lake)).awaitTermination()
    messages_df = warehouse.read("raw_messages").select("views", "scraped_at")
    assert_rows(messages_df, [(2, parse_timestamp("2020-01-01"))])


def test_ingest_runs_in_caller_session_and_detects_lake_created_after_start(
    warehouse, tmp_path
):
    options = StreamOptions(every="100 milliseconds")
    query = ingest.ingest_incremental(
        warehouse, str(tmp_path / "lake"), options=options
    )
    try:
        assert query.id in [
            active_query.id for active_query in warehouse.spark.streams.active
        ]
        write_tree(tmp_path / "draft", {"day/a.json": [make_record(1)]})
        (tmp_path / "draft").rename(tmp_path / "lake")
        for _ in range(120):
            if (
                query.awaitTermination(1)
                or not warehouse.read("raw_messages").isEmpty()
            ):
                break
        assert warehouse.read("raw_messages").count() == 1
    finally:
        query.stop()


def test_sessionization_across_micro_batches_matches_batch_sql(
    spark, warehouse, tmp_path
):
    rng = random.Random(1)
    start_time = parse_timestamp("2026-03-30 20:00")
    timestamps = [
        start_time + timedelta(minutes=5 * rng.randrange(300)) for _ in range(80)
    ]
    posts = [
        make_source_post(i, i, posted_at=timestamp)
        for i, timestamp in enumerate(timestamps)
    ]
    input_dir = StreamInputDir(spark, tmp_path, "source_posts")
    for batch_index in range(4):
        input_dir.deliver(posts[batch_index::4])
    monitors.track_posting_sessions(
        warehouse, input_dir.stream, options=OPTIONS
    ).awaitTermination()
    dataset = write_dataset(tmp_path / "dataset", {"source_posts": posts})
    assert_matches_sql(
        warehouse.read("posting_sessions"), "stream_posting_sessions", dataset
    )


def test_late_post_merges_two_sessions_in_running_stream(spark, warehouse, tmp_path):
    timestamps = [
        parse_timestamp("2026-03-30 23:30"),
        parse_timestamp("2026-03-31 00:30"),
        parse_timestamp("2026-03-31 00:00"),
    ]
    posts = [
        make_source_post(i, i, posted_at=timestamp)
        for i, timestamp in enumerate(timestamps)
    ]
    input_dir = StreamInputDir(spark, tmp_path, "source_posts")
    options = StreamOptions(every="100 milliseconds", state_partitions=2)
    query = monitors.track_posting_sessions(
        warehouse, input_dir.stream, options=options
    )
    try:
        input_dir.deliver(posts[:2])
        wait_for_batch(query, 0)
        assert warehouse.read("posting_sessions").count() == 2
        input_dir.deliver(posts[2:])
        wait_for_batch(query, 1)
        assert_rows(
            warehouse.read("posting_sessions"),
            [("shop", timestamps[0], timestamps[1], 3)],
        )
    finally:
        query.stop()


def test_rollup_is_idempotent_when_completed_batch_is_replayed(
    spark, warehouse, tmp_path
):
    input_dir = StreamInputDir(spark, tmp_path, "source_posts")
    input_dir.deliver([make_source_post(1, 1, views=5)])
    original_apply = rollups.Rollup.apply
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            rollups.Rollup,
            "apply",
            lambda *args: [original_apply(*args) for _ in range(2)],
        )
        rollups.track_channel_activity(warehouse, input_dir.stream).awaitTermination()
    assert_rows(
        warehouse.read("channel_activity").select("posts", "total_views"), [(1, 5)]
    )


def test_rescored_image_is_removed_from_previous_category(spark, warehouse, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "detector_outputs")
    for class_name in ("person", "box"):
        input_dir.deliver([{"image_path": "1.jpg", "detections": [found(class_name)]}])
        rollups.track_image_results(warehouse, input_dir.stream).awaitTermination()
    assert warehouse.read("enriched_images").count() == 1
    assert_rows(
        warehouse.read("image_report"), [(None, "product_display", 1, 0, 1, 0, 0)]
    )
