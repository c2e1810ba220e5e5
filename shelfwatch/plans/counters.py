"""Recurring job that upserts new posts and refreshed counters into the raw table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.functions.dates import from_epoch_micros, to_epoch_micros
from shelfwatch.operators.collection import latest_fetches
from shelfwatch.operators.merges import (
    CHANNEL_MESSAGE_KEY,
    MESSAGE_KEY,
    upsert_messages,
)
from shelfwatch.operators.records import (
    coerce_records,
    lake_records,
    split_valid_records,
)
from shelfwatch.plans.collect import DEFAULT_SNAPSHOT_LIMIT, snapshot_channels
from shelfwatch.plans.load import merge_messages, record_problems
from shelfwatch.plans.warehouse import Warehouse
from shelfwatch.session import checkpoint_table, temporary_scratch
from shelfwatch.sources.lake import FILE_ORDER, list_snapshots, parse_lake

# Deduplication order: keep the latest run, then the greatest channel name if channels share an id.
SNAPSHOT_ORDER = ("run", "channel_name", *FILE_ORDER)


def refresh_post_counters(
    warehouse: Warehouse,
    fetches: DataFrame,
    lake: str,
    as_of: datetime,
    limit: int = DEFAULT_SNAPSHOT_LIMIT,
) -> None:
    """Snapshot each channel's latest posts to the lake, then upsert from the snapshot files.

    File paths come from the run's manifest, so the day partition is listed only after an
    interrupted write. The table commits the last loaded run atomically with its rows. Snapshots
    that an interrupted run wrote but did not load are loaded first, before this one overwrites them.

    A new message's ``scraped_at`` is the time of the run that first wrote it. Raises ``ValueError``
    if ``as_of`` is earlier than the last loaded run, since that would roll the counters back.
    """
    table = warehouse.table("raw_messages").create_if_absent(schemas.RAW_MESSAGES)
    current_run = to_epoch_micros(as_of)
    if "snapshots" not in table.pointer().follows:
        table.overwrite(
            table.read(days=()), days=(), follows={"snapshots": current_run - 1}
        )
    last_loaded_run = table.pointer().follows["snapshots"]
    if current_run < last_loaded_run:
        raise ValueError(f"a snapshot later than {as_of} has been loaded already")
    if last_loaded_run + 1 < current_run:
        _load_snapshot_runs(warehouse, lake, last_loaded_run + 1, current_run - 1)
    snapshot_channels(fetches, lake, as_of, limit)
    _load_snapshot_runs(warehouse, lake, current_run, current_run)


def find_stale_counters(warehouse: Warehouse, fetches: DataFrame) -> DataFrame:
    """Return stored messages with fewer views than their latest fetch, to tell if a refresh is due.

    Null views are treated as 0. Messages are looked up by channel and id to avoid a full scan.
    """
    fetched = latest_fetches(fetches).select(
        "channel_name",
        F.col("post_id").alias("message_id"),
        F.col("views").alias("fetched_views"),
    )
    stored = warehouse.table("raw_messages").find(fetched.select(*CHANNEL_MESSAGE_KEY))
    views_behind = F.col("fetched_views").cast("long") - F.coalesce("views", F.lit(0))
    return (
        stored.join(fetched, list(CHANNEL_MESSAGE_KEY))
        .select(
            *CHANNEL_MESSAGE_KEY,
            "views",
            "fetched_views",
            views_behind.alias("views_behind"),
        )
        .filter(F.col("views_behind") > 0)
    )


def _load_snapshot_runs(
    warehouse: Warehouse, lake: str, first_run: int, last_run: int
) -> None:
    with temporary_scratch(warehouse.spark, "counters"):
        files = list_snapshots(warehouse.spark, lake, first_run, last_run)
        latest_run = files.agg(F.max("run")).first()[0]
        if latest_run is None:
            return
        parsed = checkpoint_table(parse_lake(files, lake))
        valid, rejected = split_valid_records(lake_records(parsed))
        record_problems(warehouse, "raw_messages", parsed, rejected)
        incoming = coerce_records(valid, from_epoch_micros(F.col("run")))
        merge = partial(upsert_messages, incoming=incoming, order=SNAPSHOT_ORDER)
        keys = incoming.select(*MESSAGE_KEY)
        merge_messages(
            warehouse, "raw_messages", keys, merge, follows={"snapshots": latest_run}
        )
