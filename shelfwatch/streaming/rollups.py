"""Incremental aggregates over rows that can be updated, such as refetched posts or rescored images.

Streaming aggregations can't retract rows. Instead, a table stores the current row for each key, and
each batch adjusts the totals by the delta between the new rows and the rows they replace.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfwatch.functions.dates import to_calendar_date
from shelfwatch.functions.detections import DEFAULT_RULES, ImageRules
from shelfwatch.functions.numbers import total
from shelfwatch.operators.collection import POST_KEY_COLUMNS
from shelfwatch.operators.images import enrich_images
from shelfwatch.operators.joins import with_keys
from shelfwatch.operators.ordering import last_per_key
from shelfwatch.plans.warehouse import Warehouse
from shelfwatch.session import checkpoint_table
from shelfwatch.sources.tables import Table, empty_dataframe
from shelfwatch.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    start_stream,
)


@dataclass(frozen=True)
class Rollup:
    """Incrementally maintained sums of ``measures`` by ``groups``, over the latest row per key.

    ``current`` stores the latest rows and ``totals`` stores the sums. The first measure must be a
    row count; groups where it is 0 are dropped. ``derived`` columns are computed from the sums.
    """

    current: Table
    key: Sequence[str]
    order: Sequence[str]
    totals: Table
    groups: Mapping[str, Column]
    measures: Mapping[str, Column]
    derived: Mapping[str, Column] = field(default_factory=dict)

    def create_tables(self, row_schema: StructType) -> None:
        """Create the ``current`` and ``totals`` tables if they don't exist."""
        current_df = self.current.create_if_absent(row_schema).read()
        self.totals.create_if_absent(
            self._add_up(self._contributions(current_df, 1)).schema
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Merge a batch into both tables. A replay is idempotent, as it replaces its own rows.

        The totals are committed first, because their delta depends on the old ``current`` rows.
        They record the next version of ``current``, so the delta isn't applied twice if the job
        stops between the two commits.
        """
        keys = batch_df.select(*self.key)
        pending_version = {self.current.name: self.next_write()}
        previous_df = checkpoint_table(with_keys(self.current.read(), keys))
        latest_df = checkpoint_table(
            last_per_key(previous_df.unionByName(batch_df), self.key, self.order)
        )
        if self.totals.pointer().follows != pending_version:
            delta_df = self._contributions(latest_df, 1).unionByName(
                self._contributions(previous_df, -1)
            )
            self.totals.update(
                delta_df.select(*self.groups),
                lambda existing_df: self._add_up(
                    existing_df.select(*delta_df.columns).unionByName(delta_df)
                ),
                follows=pending_version,
            )
        self.current.replace(latest_df, keys, found=previous_df)

    def next_write(self) -> int:
        """Return the version number of the next write to the ``current`` table."""
        return self.current.pointer().writes + 1 if self.current.exists() else 1

    def _contributions(self, df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *(group.alias(name) for name, group in self.groups.items()),
            *(
                (measure.cast("bigint") * sign).alias(name)
                for name, measure in self.measures.items()
            ),
        )

    def _add_up(self, contributions: DataFrame) -> DataFrame:
        sums = [total(name).alias(name) for name in self.measures]
        row_count = F.col(next(iter(self.measures)))
        totals_df = contributions.groupBy(*self.groups).agg(*sums)
        return totals_df.filter(row_count > 0).withColumns(dict(self.derived))


def track_channel_activity(
    warehouse: Warehouse,
    fetches: DataFrame,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Maintain ``channel_activity``: daily posts and views per channel, from the latest fetches."""
    posted_at = F.col("posted_at")
    posts = fetches.select(
        *POST_KEY_COLUMNS,
        "fetch_seq",
        posted_at,
        F.col("media").isNotNull().alias("has_media"),
        "views",
    )
    rollup = Rollup(
        current=warehouse.table("latest_posts"),
        key=POST_KEY_COLUMNS,
        order=["fetch_seq"],
        totals=warehouse.table("channel_activity"),
        groups={
            "channel_name": F.col("channel_name"),
            "post_day": to_calendar_date(posted_at),
        },
        measures={
            "posts": posted_at.isNotNull(),
            "media_posts": F.col("has_media"),
            "total_views": F.col("views"),
            "posts_with_views": F.col("views").isNotNull(),
        },
        derived={"avg_views": F.try_divide("total_views", "posts_with_views")},
    )
    rollup.create_tables(posts.schema)
    return start_stream(warehouse, "channel_activity", posts, rollup.apply, options)


def track_image_results(
    warehouse: Warehouse,
    detected: DataFrame,
    rules: ImageRules = DEFAULT_RULES,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Maintain ``enriched_images`` (one row per image) and ``image_report`` (by channel, category).

    An image's view count is looked up from its message in ``raw_messages`` when the image arrives.
    """
    rollup = Rollup(
        current=warehouse.table("enriched_images"),
        key=["image_path"],
        order=["arrival"],
        totals=warehouse.table("image_report"),
        groups={"channel": F.col("channel"), "category": F.col("category")},
        measures={
            "images": F.lit(1),
            "medical_images": F.col("is_medical"),
            "detections": F.col("total_detections"),
            "matched_images": F.col("is_matched"),
            "total_views": F.col("views"),
        },
    )

    def with_views(images_df: DataFrame) -> DataFrame:
        messages = with_keys(
            warehouse.read("raw_messages"), images_df.select("message_id")
        )
        post_day = to_calendar_date(F.col("message_date")).alias("post_day")
        views_df = messages.select(
            "message_id", post_day, "views", F.lit(True).alias("is_matched")
        )
        joined_df = images_df.join(views_df, "message_id", "left").fillna(
            {"is_matched": False}
        )
        return joined_df.withColumn(
            "arrival", F.lit(rollup.next_write()).cast("bigint")
        )

    def apply_batch(batch_df: DataFrame) -> None:
        rollup.apply(with_views(batch_df))

    enriched_df = enrich_images(detected, rules)
    warehouse.ensure_tables()
    rollup.create_tables(
        with_views(empty_dataframe(warehouse.spark, enriched_df.schema)).schema
    )
    return start_stream(warehouse, "image_report", enriched_df, apply_batch, options)
