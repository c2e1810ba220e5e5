"""Materialized product mention sums per channel and day, so reports avoid scanning message text.

Once the sums exist, every load updates them incrementally. Their metadata records the exact source
partition folders they were computed from, so partitions left stale by an interrupted job or another
writer can be detected. A refresh recomputes those partitions; until then, reports aggregate them
directly from the messages.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.products import MENTION_KEY, merge_mention_sums, mention_sums
from shelfwatch.plans.warehouse import MENTION_SUM_TABLES, Warehouse
from shelfwatch.session import temporary_table
from shelfwatch.sources.tables import StagedWrite, TableSnapshot

logger = logging.getLogger(__name__)


def refresh_product_mentions(
    warehouse: Warehouse, products: Sequence[str], source: str = "raw_messages"
) -> DataFrame:
    """Refresh and return the mention sums of a message table.

    The sums are fully rebuilt if they don't exist or the product list has changed. Otherwise only
    stale day partitions are recomputed, and nothing is written if there are none.
    """
    source_table = warehouse.table(source)
    sums_table = warehouse.table(MENTION_SUM_TABLES[source])
    source_snapshot = source_table.pointer()
    stale_days = (
        _find_stale_days(sums_table.pointer(), source_snapshot, products)
        if sums_table.exists()
        else None
    )
    if stale_days is None or stale_days:
        sums = mention_sums(source_table.read(stale_days, at=source_snapshot), products)
        sums_table.overwrite(
            sums,
            stale_days,
            {"products": list(products), "folders": source_snapshot.folders},
        )
    return sums_table.read()


def apply_update_to_mention_sums(warehouse: Warehouse, update: StagedWrite) -> None:
    """Apply a committed update to the sums, subtracting removed messages and adding written ones.

    Messages that mention no product, or whose changes don't affect the sums, cause no partition
    rewrites.
    """
    source = update.table.name
    sums_table = warehouse.table(MENTION_SUM_TABLES[source])
    if not sums_table.exists():
        return
    sums_snapshot = sums_table.pointer()
    products = sums_snapshot.follows["products"]
    if _find_stale_days(sums_snapshot, update.before, products):
        refresh_product_mentions(warehouse, products, source)
    elif update.changes is not None:
        with temporary_table(
            mention_sums(update.changes, products, F.col("_change"))
        ) as deltas:
            sums_table.update(
                deltas.select(*MENTION_KEY),
                lambda existing: merge_mention_sums(existing.unionByName(deltas)),
                days=update.days,
                follows={"folders": update.after.folders},
            )


def get_current_mention_sums(
    warehouse: Warehouse, products: Sequence[str], source: str = "raw_messages"
) -> DataFrame | None:
    """Return up-to-date mention sums, or ``None`` if none are materialized for these products.

    Nothing is written. Message text is scanned only for stale day partitions.
    """
    source_table = warehouse.table(source)
    sums_table = warehouse.table(MENTION_SUM_TABLES[source])
    if not sums_table.exists():
        return None
    sums_snapshot = sums_table.pointer()
    source_snapshot = source_table.pointer()
    stale_days = _find_stale_days(sums_snapshot, source_snapshot, products)
    if stale_days is None:
        return None
    fresh_sums = sums_table.read(
        sums_snapshot.folders.keys() - stale_days, at=sums_snapshot
    )
    if not stale_days:
        return fresh_sums
    logger.warning(
        "%s is out of date in %d days, whose messages are read",
        sums_table.name,
        len(stale_days),
    )
    return fresh_sums.unionByName(
        mention_sums(source_table.read(stale_days, at=source_snapshot), products)
    )


def _find_stale_days(
    sums_snapshot: TableSnapshot,
    source_snapshot: TableSnapshot,
    products: Sequence[str],
) -> set[str] | None:
    """Return the days whose source partitions changed, or ``None`` if the product list differs."""
    if sums_snapshot.follows["products"] != list(products):
        return None
    return {
        day
        for day, _ in sums_snapshot.follows["folders"].items()
        ^ source_snapshot.folders.items()
    }
