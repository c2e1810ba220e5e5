"""Stateful streaming aggregations, each materialized in a warehouse table."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.dates import parse_utc
from shelfwatch.functions.keys import photo_path
from shelfwatch.operators import sessions
from shelfwatch.operators.collection import POST_KEY_COLUMNS
from shelfwatch.operators.copies import distinct_rows
from shelfwatch.operators.joins import with_keys
from shelfwatch.operators.offers import OFFER_KEY, extract_price_quotes
from shelfwatch.operators.products import product_mentions
from shelfwatch.operators.records import rejection_reason
from shelfwatch.plans.warehouse import Warehouse
from shelfwatch.session import checkpoint_table
from shelfwatch.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    start_upsert_stream,
    start_stream,
)
from shelfwatch.vocabulary import PRODUCTS

LATENESS_THRESHOLD = timedelta(hours=24)


def track_product_mentions(
    warehouse: Warehouse,
    fetches: DataFrame,
    products: Sequence[str] = PRODUCTS,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Maintain ``product_mentions``: distinct post and channel counts per product and window.

    Windows are 24 hours long and slide every six hours. Streaming doesn't support distinct counts,
    so each mention emits one row for its post and one, with a null ``post_id``, for its channel.
    These rows are deduplicated and then counted.
    """
    dated_fetches = fetches.filter(F.col("posted_at").isNotNull())
    key_columns = ["window_start", "window_end", "product"]
    distinct_mentions = (
        product_mentions(dated_fetches, products, "post_text")
        .select(
            F.window("posted_at", "24 hours", "6 hours"), "product", *POST_KEY_COLUMNS
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "product",
            "channel_name",
            F.explode(F.array("post_id", F.lit(None))).alias("post_id"),
        )
        .transform(distinct_rows)
    )
    counts = distinct_mentions.groupBy(*key_columns).agg(
        F.count("post_id").alias("posts"),
        F.count_if(F.col("post_id").isNull()).alias("channels"),
    )
    return start_upsert_stream(
        warehouse, "product_mentions", counts, key_columns, options
    )


def track_latest_prices(
    warehouse: Warehouse,
    fetches: DataFrame,
    products: Sequence[str] = PRODUCTS,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Maintain ``latest_prices``: the latest, lowest and highest quote per channel and product.

    Quotes are ordered by posting time, so a refetched old post never overwrites a newer one.
    """
    quotes = extract_price_quotes(
        fetches.filter(F.col("posted_at").isNotNull()), products, "post_text"
    )
    latest_quote = F.max(F.struct("posted_at", "fetch_seq", "post_id", "price"))
    latest_prices = quotes.groupBy(*OFFER_KEY).agg(
        latest_quote["post_id"].alias("post_id"),
        latest_quote["posted_at"].alias("quoted_at"),
        latest_quote["price"].alias("price"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
    )
    return start_upsert_stream(
        warehouse, "latest_prices", latest_prices, OFFER_KEY, options
    )


def track_posting_sessions(
    warehouse: Warehouse,
    fetches: DataFrame,
    gap: timedelta = sessions.SESSION_GAP,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Maintain ``posting_sessions``: each channel's posts, sessionized by inactivity over ``gap``.

    The stream aggregates posts per time slot. Only the sessions adjacent to a batch's slots are
    recomputed from their slots, which lets a late post merge two sessions.
    """
    slot_updates = sessions.posting_slots(fetches, gap)
    slots_table = warehouse.table("posting_slots").create_if_absent(slot_updates.schema)
    sessions_table = warehouse.table("posting_sessions")
    sessions_table.create_if_absent(
        sessions.posting_sessions(slots_table.read(), gap).schema
    )

    def apply_batch(batch_df: DataFrame) -> None:
        keys = batch_df.select(*sessions.SLOT_KEY)
        slots_table.replace(batch_df, keys)
        adjacent_df = checkpoint_table(
            sessions.find_adjacent_sessions(sessions_table.read(), batch_df, gap)
        )
        affected_keys = (
            sessions.explode_session_slots(adjacent_df, gap)
            .select(*sessions.SLOT_KEY)
            .unionByName(keys)
        )
        recomputed_df = checkpoint_table(
            sessions.posting_sessions(with_keys(slots_table.read(), affected_keys), gap)
        )
        sessions_table.replace(
            recomputed_df, adjacent_df.select(*sessions.SESSION_KEY), found=adjacent_df
        )

    return start_stream(
        warehouse, "posting_sessions", slot_updates, apply_batch, options
    )


def track_photo_arrivals(
    warehouse: Warehouse,
    fetches: DataFrame,
    files: DataFrame,
    late_after: timedelta = LATENESS_THRESHOLD,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Maintain ``photo_arrivals``: whether each post's photo is 'on_time', 'late' or 'missing'.

    The two streams are unioned and aggregated by path. Unlike a stream-stream outer join, this
    needs no watermark: a photo is reported as missing immediately and updated when it arrives.
    """
    posts = fetches.filter(
        F.col("media.photo") & F.col("posted_at").isNotNull()
    ).select(
        photo_path(F.col("channel_name"), F.col("post_id")).alias("image_path"),
        F.struct("posted_at", *POST_KEY_COLUMNS).alias("post"),
    )
    status = (
        F.when(F.col("stored_at").isNull(), "missing")
        .when(F.col("stored_at") > F.col("post.posted_at") + F.lit(late_after), "late")
        .otherwise("on_time")
    )
    arrivals = (
        posts.unionByName(
            files.select("image_path", "modified_at"), allowMissingColumns=True
        )
        .groupBy("image_path")
        .agg(F.min("post").alias("post"), F.min("modified_at").alias("stored_at"))
        .filter(F.col("post").isNotNull())
        .withColumn("status", status)
        .select(
            "post.channel_name", "post.post_id", "post.posted_at", "stored_at", "status"
        )
    )
    return start_upsert_stream(
        warehouse, "photo_arrivals", arrivals, POST_KEY_COLUMNS, options
    )


def track_load_quality(
    warehouse: Warehouse,
    records: DataFrame,
    late_after: timedelta = LATENESS_THRESHOLD,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Maintain ``load_quality``: counts of rejected, undated and late records per landing hour.

    ``deliveries`` counts every row; all other metrics deduplicate redelivered records.
    """
    posted_at = F.col("posted_at")
    flags = {
        "records": F.lit(True),
        "rejected": rejection_reason().isNotNull(),
        "undated": posted_at.isNull(),
        "late_records": F.col("landed_at") > posted_at + F.lit(late_after),
        "negative_counts": (F.col("views") < 0) | (F.col("forwards") < 0),
    }
    deduplicated_df = (
        records.withColumn("posted_at", parse_utc(F.col("message_date")))
        .select(
            "record_seq",
            "landed_at",
            *(flag.alias(name) for name, flag in flags.items())
        )
        .transform(distinct_rows)
    )
    metric_columns = ["deliveries", *flags]
    hourly_counts = (
        records.select("landed_at", F.lit(True).alias("deliveries"))
        .unionByName(deduplicated_df, allowMissingColumns=True)
        .groupBy(F.window("landed_at", "1 hour"))
        .agg(*(F.count_if(name).alias(name) for name in metric_columns))
        .select(F.col("window.start").alias("landed_hour"), *metric_columns)
    )
    return start_upsert_stream(
        warehouse, "load_quality", hourly_counts, ["landed_hour"], options
    )
