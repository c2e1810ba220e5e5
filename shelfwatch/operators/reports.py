"""Reports on message volume, channel activity and media usage.

Reports read the raw message table without cleaning: names are matched exactly, averages ignore null
views, and a null ``has_media`` is treated as false. Each report uses a single scan. For results
with one row per day, a single task merges and sorts the partial aggregates to avoid a second
shuffle.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.dates import to_calendar_date, to_utc_date, utc_literal
from shelfwatch.functions.numbers import rounded_mean, rounded_ratio, total
from shelfwatch.operators.arguments import require_between
from shelfwatch.operators.ordering import with_row_number

MAX_DAYS = 30


def filter_by_channel(raw: DataFrame, channel: str | None) -> DataFrame:
    """Filter by exact channel name, or return all rows if ``channel`` is ``None`` or empty."""
    return raw.filter(F.col("channel_name") == channel) if channel else raw


def period_start(today: date, days: int = 7) -> date:
    """Return the first day of the reporting period, ``days`` days before ``today``."""
    require_between("days", days, 1, MAX_DAYS)
    return to_utc_date(today) - timedelta(days)


def _in_period(today: date, days: int) -> Column:
    return F.col("message_date") >= utc_literal(period_start(today, days))


def filter_trailing_days(raw: DataFrame, today: date, days: int = 7) -> DataFrame:
    """Return messages dated on or after :func:`period_start`, including future-dated ones."""
    return raw.filter(_in_period(today, days))


def _post_day() -> Column:
    return to_calendar_date(F.col("message_date"))


def _partial_aggregates() -> list[Column]:
    """Return message aggregates that can be rolled up across groups."""
    return [
        F.count("*").alias("messages"),
        F.count_if("has_media").alias("with_media"),
        F.sum("views").alias("view_sum"),
        F.count("views").alias("view_count"),
        F.max("views").alias("max_views"),
    ]


def message_stats(raw: DataFrame) -> DataFrame:
    """Return one row with message and channel counts, media usage and average views."""
    channel_stats = raw.groupBy("channel_name").agg(*_partial_aggregates())
    avg_views = rounded_ratio(F.sum("view_sum"), F.sum("view_count"))
    return channel_stats.agg(
        total("messages").alias("total_messages"),
        F.count("channel_name").alias("channels"),
        F.sum("with_media").alias("with_media"),
        (F.sum("messages") - F.sum("with_media")).alias("without_media"),
        F.coalesce(avg_views, F.lit(0.0)).alias("average_views"),
    )


def channel_counts(raw: DataFrame) -> DataFrame:
    """Count ``messages`` per channel, sorted by count descending."""
    counts = raw.groupBy("channel_name").agg(F.count("*").alias("messages"))
    return counts.orderBy(F.desc("messages"), "channel_name")


def _rank_channels(channel_stats: DataFrame, measure: str) -> DataFrame:
    ranked = with_row_number(channel_stats, [F.desc(measure), "channel_name"], "place")
    return ranked.select("channel_name", "place", *channel_stats.columns[1:])


def channel_summary(raw: DataFrame) -> DataFrame:
    """Rank all channels by message count, with view and media statistics."""
    channel_stats = raw.groupBy("channel_name").agg(
        F.count("*").alias("messages"),
        F.avg("views").alias("avg_views"),
        F.max("views").alias("max_views"),
        F.count_if("has_media").alias("with_media"),
    )
    return _rank_channels(channel_stats, "messages")


def _aggregate_by_day(raw: DataFrame) -> DataFrame:
    return raw.groupBy(_post_day().alias("post_day")).agg(
        F.count("*").alias("messages"), F.avg("views").alias("avg_views")
    )


def daily_trends(raw: DataFrame, today: date, days: int = 7) -> DataFrame:
    """Return daily message counts and average views, oldest first, with the period total."""
    period_window = Window.partitionBy()
    return (
        _aggregate_by_day(filter_trailing_days(raw, today, days))
        .coalesce(1)
        .withColumn("period_messages", F.sum("messages").over(period_window))
        .orderBy("post_day")
    )


def channel_daily_activity(
    raw: DataFrame, channel: str, today: date, days: int = 7
) -> DataFrame:
    """Return a channel's daily message counts and average views for the period, newest first."""
    messages = filter_trailing_days(raw, today, days).filter(
        F.col("channel_name") == channel
    )
    return _aggregate_by_day(messages).orderBy(F.desc("post_day"))


def channel_activity_summary(raw: DataFrame, channel: str) -> DataFrame:
    """Return a channel's all-time statistics, or no rows if the channel is unknown."""
    return (
        raw.filter(F.col("channel_name") == channel)
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("total_messages"),
            rounded_mean(F.col("views")).alias("overall_avg_views"),
            F.coalesce(F.max("views"), F.lit(0)).alias("max_views"),
            F.count_if("has_media").alias("media_count"),
        )
    )


def channel_activity(
    raw: DataFrame, channel: str, today: date, days: int = 7
) -> DataFrame:
    """Return a channel's daily activity for the period, newest first, with all-time statistics.

    A channel with no messages in the period yields one row with a null ``post_day``. An unknown
    channel yields no rows.
    """
    # Messages outside the period are grouped under a null day and only count in all-time totals.
    post_day = F.when(_in_period(today, days), _post_day()).alias("post_day")
    daily_stats = (
        raw.filter(F.col("channel_name") == channel)
        .groupBy(post_day)
        .agg(*_partial_aggregates())
    )
    all_time = Window.partitionBy()
    has_day = F.col("post_day").isNotNull()
    avg_views = rounded_ratio(
        F.sum("view_sum").over(all_time), F.sum("view_count").over(all_time)
    )
    report = daily_stats.coalesce(1).select(
        "post_day",
        F.when(has_day, F.col("messages")).otherwise(0).alias("messages"),
        F.when(has_day, F.try_divide("view_sum", "view_count")).alias("avg_views"),
        F.sum("messages").over(all_time).alias("total_messages"),
        F.coalesce(avg_views, F.lit(0.0)).alias("overall_avg_views"),
        F.coalesce(F.max("max_views").over(all_time), F.lit(0)).alias("max_views"),
        F.sum("with_media").over(all_time).alias("media_count"),
        (F.count("post_day").over(all_time) == 0).alias("_silent"),
    )
    return (
        report.filter(has_day | F.col("_silent"))
        .drop("_silent")
        .orderBy(F.desc("post_day"))
    )


def visual_overall(raw: DataFrame) -> DataFrame:
    """Return one row comparing counts and average views of messages with and without media."""
    has_media = F.coalesce("has_media", F.lit(False))
    views = F.col("views")
    return raw.agg(
        F.count_if(has_media).alias("with_media"),
        F.count_if(~has_media).alias("without_media"),
        rounded_mean(F.when(has_media, views)).alias("avg_views_with_media"),
        rounded_mean(F.when(~has_media, views)).alias("avg_views_without_media"),
        rounded_mean(views).alias("avg_views_all"),
    )


def visual_by_channel(raw: DataFrame) -> DataFrame:
    """Rank all channels by the percentage of their messages that have media."""
    message_count = F.count("*")
    media_count = F.count_if("has_media")
    channel_stats = raw.groupBy("channel_name").agg(
        message_count.alias("total_messages"),
        media_count.alias("with_media"),
        rounded_ratio(media_count * 100, message_count).alias("media_percentage"),
    )
    return _rank_channels(channel_stats, "media_percentage")


def media_sample(raw: DataFrame, limit: int = 20) -> DataFrame:
    """Return the media messages with the lowest IDs, as a sample for testing the image jobs."""
    with_media = raw.filter(F.col("has_media")).select("message_id", "channel_name")
    return with_media.orderBy("message_id").limit(limit)
