"""Jobs that load the JSON lake or incoming records into the message tables.

Bad input does not fail a load. It is quarantined for inspection in the ``unreadable_files``,
``rejected_lake_records`` and ``rejected_records`` tables, without duplicates on reruns.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators import merges
from shelfwatch.operators.merges import MESSAGE_KEY
from shelfwatch.operators.records import (
    MAX_CHANNEL_LENGTH,
    coerce_records,
    lake_records,
    split_valid_records,
    rejection_reason,
    unreadable_files,
)
from shelfwatch.operators.reports import channel_counts
from shelfwatch.plans.mentions import apply_update_to_mention_sums
from shelfwatch.plans.warehouse import Warehouse
from shelfwatch.session import (
    checkpoint,
    checkpoint_table,
    run_concurrently,
    temporary_scratch,
)
from shelfwatch.sources.lake import FILE_ORDER, list_lake, parse_lake, with_lake_day
from shelfwatch.sources.tables import COMPRESSION, DayChange, Table

logger = logging.getLogger(__name__)

ARRIVAL_ORDER = ("record_seq",)

MergeFunction = Callable[
    [DataFrame, DataFrame, Sequence[str], Sequence[str]], DataFrame
]


@dataclass(frozen=True)
class LoadReport:
    """Summary of a lake load. The per-key ``changes`` are populated only on request."""

    records_read: int
    records_rejected: int
    corrupt_files: int
    table_rows: int
    rows_per_channel: DataFrame
    changes: DataFrame | None
    changed_days: Sequence[DayChange]

    @property
    def records_loaded(self) -> int:
        return self.records_read - self.records_rejected


def load_messages(
    warehouse: Warehouse,
    lake: str,
    as_of: datetime,
    day: date | str | None = None,
    order: Sequence[str] = FILE_ORDER,
    key: Sequence[str] = MESSAGE_KEY,
    inventory: DataFrame | None = None,
    with_changes: bool = False,
) -> LoadReport:
    """Upsert all of the lake's day partitions, or only ``day``, into ``raw_messages``.

    Records are deduplicated by ``key``, keeping the last in ``order``. Inserted rows get ``as_of``
    as ``scraped_at``; existing rows keep theirs. A missing or empty lake loads nothing. Providing
    an ``inventory`` skips file listing.
    """
    table = warehouse.table("raw_messages").create_if_absent(schemas.RAW_MESSAGES)
    with temporary_scratch(warehouse.spark, "load"):
        parsed = parse_lake(
            list_lake(warehouse.spark, lake, day, inventory=inventory), lake
        )
        merge = merges.upsert_messages
        return _load_table(
            warehouse,
            table,
            parsed,
            as_of,
            merge,
            order,
            key,
            with_changes=with_changes,
        )


def load_serving_table(
    warehouse: Warehouse,
    lake: str,
    as_of: datetime,
    key: Sequence[str] = MESSAGE_KEY,
    inventory: DataFrame | None = None,
) -> LoadReport:
    """Recursively load the lake's JSON files into ``serving_messages``, replacing whole rows.

    Every loaded row gets ``as_of`` as ``scraped_at``. Channel names may be of any length.
    """
    table = warehouse.table("serving_messages").create_if_absent(
        schemas.SERVING_MESSAGES
    )
    with temporary_scratch(warehouse.spark, "load"):
        files = list_lake(warehouse.spark, lake, recursive=True, inventory=inventory)
        parsed = parse_lake(files, lake)
        merge = merges.replace_messages
        return _load_table(
            warehouse, table, parsed, as_of, merge, FILE_ORDER, key, None
        )


def _load_table(
    warehouse: Warehouse,
    table: Table,
    parsed: DataFrame,
    as_of: datetime,
    merge: MergeFunction,
    order: Sequence[str],
    key: Sequence[str],
    max_channel_length: int | None = MAX_CHANNEL_LENGTH,
    with_changes: bool = False,
) -> LoadReport:
    parsed = checkpoint_table(parsed, COMPRESSION)
    is_record = F.col("record_index").isNotNull()
    counts = parsed.agg(
        F.count_if(is_record),
        F.count_if(is_record & rejection_reason(max_channel_length).isNotNull()),
        F.count("problem"),
    )
    valid, rejected = split_valid_records(lake_records(parsed), max_channel_length)
    incoming = coerce_records(with_lake_day(valid), as_of)
    existing, changes = table.read(), None
    if with_changes:
        changes = checkpoint(
            merges.classify_upsert_changes(existing, incoming, order, key)
        )
    merge_incoming = partial(merge, incoming=incoming, order=order, key=key)
    changed_days, (num_read, num_rejected, num_corrupt), rows_before, _ = (
        run_concurrently(
            warehouse.spark,
            partial(
                merge_messages,
                warehouse,
                table.name,
                incoming.select(*key),
                merge_incoming,
            ),
            counts.first,
            existing.count,
            partial(record_problems, warehouse, table.name, parsed, rejected),
        )
    )
    rows_after = rows_before + sum(
        day.rows_added - day.rows_removed for day in changed_days
    )
    report = LoadReport(
        num_read,
        num_rejected,
        num_corrupt,
        rows_after,
        channel_counts(table.read()),
        changes,
        changed_days,
    )
    logger.info(
        "loaded %d records; the table has %d rows",
        num_read - num_rejected,
        report.table_rows,
    )
    if num_rejected or num_corrupt:
        logger.warning(
            "set aside %d refused records and %d unreadable files",
            num_rejected,
            num_corrupt,
        )
    return report


def merge_messages(
    warehouse: Warehouse,
    name: str,
    keys: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    follows: Mapping[str, int] | None = None,
) -> Sequence[DayChange]:
    """Merge the messages matching ``keys`` into a table and update its mention sums, if any.

    Only day partitions with changed messages are rewritten and returned, so repeating a load
    rewrites none.
    """
    with temporary_scratch(warehouse.spark, "merge"):
        update = warehouse.table(name).stage_update(keys, merge)
        update.commit(follows)
        logger.info("%d days of %s have changed", len(update.days), name)
        apply_update_to_mention_sums(warehouse, update)
    return update.summary


def record_problems(
    warehouse: Warehouse, target: str, parsed: DataFrame, refused: DataFrame
) -> None:
    """Store the unreadable files and rejected records from a load into table ``target``.

    Earlier entries for the same target and files are replaced.
    """
    target_col = F.lit(target).alias("target")
    file_keys = parsed.select(target_col, "file_path")
    unreadable = unreadable_files(parsed, "modified_at").select(target_col, "*")
    rejected = refused.select(
        target_col, *FILE_ORDER, "reason", "raw_data", "modified_at"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("unreadable_files").replace(unreadable, file_keys),
        lambda: warehouse.table("rejected_lake_records").replace(rejected, file_keys),
    )


def quarantine_records(warehouse: Warehouse, records: DataFrame) -> None:
    """Store incoming records that fail validation in ``rejected_records``, with all their fields."""
    _, rejected = split_valid_records(records)
    warehouse.table("rejected_records").replace(
        rejected.distinct(), rejected.select(*ARRIVAL_ORDER)
    )


def merge_records(
    warehouse: Warehouse, records: DataFrame, key: Sequence[str] = MESSAGE_KEY
) -> Sequence[DayChange]:
    """Upsert incoming records into ``raw_messages`` and return the changes per day partition.

    New messages get ``landed_at`` as ``scraped_at``. Rejected records are quarantined.
    """
    table = warehouse.table("raw_messages").create_if_absent(schemas.RAW_MESSAGES)
    incoming = _to_raw_messages(records)
    merge = partial(
        merges.upsert_messages, incoming=incoming, order=ARRIVAL_ORDER, key=key
    )
    changed_days, _ = run_concurrently(
        warehouse.spark,
        lambda: merge_messages(warehouse, table.name, incoming.select(*key), merge),
        lambda: quarantine_records(warehouse, records),
    )
    return changed_days


def upsert_records(
    warehouse: Warehouse, records: DataFrame, key: Sequence[str] = MESSAGE_KEY
) -> DataFrame:
    """Like :func:`merge_records`, but return the changes per key."""
    existing = (
        warehouse.table("raw_messages").create_if_absent(schemas.RAW_MESSAGES).read()
    )
    merge_records(warehouse, records, key)
    return merges.classify_upsert_changes(
        existing, _to_raw_messages(records), ARRIVAL_ORDER, key
    )


def _to_raw_messages(records: DataFrame) -> DataFrame:
    return coerce_records(split_valid_records(records)[0], F.col("landed_at"))
