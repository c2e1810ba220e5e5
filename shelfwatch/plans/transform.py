"""Transformation jobs: fully rebuild the star schema or refresh it incrementally.

Each mart records the base table versions (write counts) it has processed. A refresh uses these to
find changed day partitions, whichever job wrote them, and to resume after an interruption.

All marts are staged before any is committed. Their pointers are then swapped in dependency order,
dimensions before facts, so a new fact row never references a missing channel or date.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import to_calendar_date
from shelfwatch.functions.keys import date_key
from shelfwatch.functions.numbers import total
from shelfwatch.operators import marts
from shelfwatch.operators.joins import with_keys
from shelfwatch.operators.staging import stage_messages
from shelfwatch.plans.warehouse import BASE_TABLES, PUBLISHED_TABLES, Warehouse
from shelfwatch.session import checkpoint_table, run_concurrently, temporary_scratch
from shelfwatch.sources.catalog import Database
from shelfwatch.sources.tables import StagedWrite, day_name


def build_star_schema(
    warehouse: Warehouse, database: str, as_of: datetime, by_channel: bool = False
) -> Database:
    """Rebuild the four marts and publish them to ``database`` with the staging view and base tables.

    If a write fails, the error propagates and all existing marts are left unchanged.
    Pass ``by_channel`` if messages are keyed by channel and id.
    """
    _MartUpdate(warehouse.ensure_tables(), as_of, by_channel, rebuild=True).run()
    return warehouse.publish(database)


def refresh_marts(
    warehouse: Warehouse, as_of: datetime, by_channel: bool = False
) -> None:
    """Incrementally refresh the marts for changed day partitions and republish them.

    The result matches a full rebuild, except for ``updated_at`` in rows that were not recomputed.
    A missing mart is built in full. Nothing is written if the base tables have not changed.
    """
    _MartUpdate(warehouse.ensure_tables(), as_of, by_channel, rebuild=False).run()
    warehouse.publish()


class _MartUpdate:
    """A single mart rebuild or refresh, against a snapshot of the base tables taken at its start."""

    def __init__(
        self, warehouse: Warehouse, as_of: datetime, by_channel: bool, rebuild: bool
    ):
        self.warehouse = warehouse
        self.as_of = as_of
        self.by_channel = by_channel
        self.rebuild = rebuild
        self.sources = {name: warehouse.table(name).pointer() for name in BASE_TABLES}
        self.progress = {name: pointer.writes for name, pointer in self.sources.items()}
        # A rebuild scans the messages three times; reuse the DataFrame to list the files only once.
        self.whole = {name: warehouse.read(name) for name in BASE_TABLES if rebuild}

    def run(self) -> None:
        spark = self.warehouse.spark
        with temporary_scratch(spark, "marts"):
            dim_writes, fact_writes = run_concurrently(
                spark, self._stage_dimensions, self._stage_facts
            )
        for staged_write in (*dim_writes, *fact_writes):
            staged_write.commit(self.progress)

    def _stale_days(
        self, mart_name: str, source: str = "raw_messages"
    ) -> list[str] | None:
        """Return the ``source`` day partitions the mart has not processed, or ``None`` for all."""
        mart = self.warehouse.table(mart_name)
        if self.rebuild or not mart.exists():
            return None
        return self.sources[source].days_changed_after(
            mart.pointer().follows.get(source, 0)
        )

    def _read(self, source: str, days: list[str] | None = None) -> DataFrame:
        if self.rebuild:
            return self.whole[source]
        return self.warehouse.table(source).read(days, at=self.sources[source])

    def _message_facts(self, days: list[str] | None) -> DataFrame:
        staged_df = stage_messages(self._read("raw_messages", days))
        return marts.fct_messages(staged_df, self.as_of, self.by_channel)

    def _stage_dimensions(self) -> list[StagedWrite]:
        """Stage dimensions from daily aggregates, since first/last post dates can't be retracted."""
        table_names = "channel_days", "dim_channels", "dim_dates"
        if all(self._stale_days(name) == [] for name in table_names):
            return []
        daily_table, channel_table, date_table = map(self.warehouse.table, table_names)
        stale_days = self._stale_days("channel_days")
        daily_df = marts.channel_days(
            stage_messages(self._read("raw_messages", stale_days))
        )
        if stale_days is not None:
            daily_df = daily_df.union(
                daily_table.read().filter(~day_name("post_day").isin(stale_days))
            )
        daily_write = daily_table.stage(daily_df)
        channel_write = channel_table.stage(
            marts.channels_of_days(daily_write.read(), self.as_of)
        )
        return [
            daily_write,
            channel_write,
            date_table.stage(marts.dates_of_channels(channel_write.read())),
        ]

    def _stage_facts(self) -> list[StagedWrite]:
        """Stage the fact tables. Their keys are hashes, so they need not wait for the dimensions."""
        post_days, load_days = (
            self._stale_days("fct_image_detections", source) for source in BASE_TABLES
        )
        if load_days is None:
            spark = self.warehouse.spark
            return run_concurrently(
                spark, self._stage_message_facts, self._stage_all_image_facts
            )
        if post_days == load_days == self._stale_days("fct_messages") == []:
            return []
        fact_write = self._stage_message_facts()
        return [fact_write, self._stage_image_facts(fact_write, post_days, load_days)]

    def _stage_message_facts(self) -> StagedWrite:
        """Stage message facts without a shuffle; each source partition maps to one fact partition."""
        stale_days = self._stale_days("fct_messages")
        fact_table = self.warehouse.table("fct_messages")
        date_keys = stale_days and list(map(date_key, stale_days))
        return fact_table.stage(self._message_facts(stale_days), date_keys, by_day=True)

    def _stage_all_image_facts(self) -> StagedWrite:
        """Join all detections to a few message columns, without waiting for the message fact write."""
        detections_df = self._read("image_detections")
        message_facts_df = self._message_facts(None)
        image_facts_df = marts.fct_image_detections(
            detections_df, message_facts_df, self.by_channel
        )
        return self.warehouse.table("fct_image_detections").stage(image_facts_df)

    def _stage_image_facts(
        self, fact_write: StagedWrite, post_days: list[str], load_days: list[str]
    ) -> StagedWrite:
        """Recompute detections in changed partitions, and those whose message is or was in one."""
        image_fact_table = self.warehouse.table("fct_image_detections")
        detections_df = self._read("image_detections")
        date_keys = list(map(date_key, post_days))
        load_day = day_name(self.warehouse.table("image_detections").day)
        affected_dfs = [
            image_fact_table.read().filter(
                F.col("date_key").isin(date_keys) | load_day.isin(load_days)
            ),
            self._read("image_detections", load_days),
            with_keys(detections_df, fact_write.read(date_keys).select("message_id")),
        ]
        ids_df = reduce(
            DataFrame.union, (df.select("detection_id") for df in affected_dfs)
        )
        ids_df = checkpoint_table(ids_df)
        updates_df = marts.fct_image_detections(
            with_keys(detections_df, ids_df), fact_write.read(), self.by_channel
        )
        return image_fact_table.stage_update(ids_df, lambda _: updates_df)


def describe_models(database: Database) -> DataFrame:
    """Return each published model's kind, row count, and distinct channel and day counts."""
    channel = F.col("channel_key")
    day = F.col("date_key")
    keys_by_model = {
        "stage_messages": {
            "channels": F.col("channel_name"),
            "days": to_calendar_date(F.col("message_date")),
        },
        "dim_channels": {"channels": channel},
        "dim_dates": {"days": day},
        "fct_messages": {"channels": channel, "days": day},
        "fct_image_detections": {"channels": channel, "days": day},
    }

    def describe_model(model: str, keys: dict[str, Column]) -> DataFrame:
        grouped = database.read(model).groupBy(
            *(key.alias(name) for name, key in keys.items())
        )
        return grouped.count().agg(
            F.lit(model).alias("model"),
            F.lit(database.kind(model)).alias("kind"),
            total("count").alias("row_count"),
            *(F.count_distinct(name).alias(name) for name in keys),
        )

    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union, map(describe_model, keys_by_model, keys_by_model.values()))


def describe_published(database: Database) -> DataFrame:
    """Return the row count, distinct message id count and total views of each published object."""

    def build_stats_sql(name: str) -> str:
        columns = database.read(name).columns
        ids_expr = (
            "count(DISTINCT message_id)" if "message_id" in columns else "bigint(NULL)"
        )
        views_expr = "coalesce(sum(views), 0)" if "views" in columns else "bigint(NULL)"
        return (
            f"SELECT '{name}' AS object_name, count(*) AS row_count, {ids_expr} AS message_ids,"
            f" {views_expr} AS total_views FROM {database.qualified(name)}"
        )

    return database.spark.sql(
        " UNION ALL ".join(map(build_stats_sql, PUBLISHED_TABLES))
    )
