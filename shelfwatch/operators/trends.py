"""Post volume and engagement trends over time."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.dates import (
    to_calendar_date,
    format_year_month,
    seconds_between,
    utc_literal,
    week_start,
)
from shelfwatch.operators.collection import POST_KEY_COLUMNS
from shelfwatch.operators.joins import join_aggregate

SUBTOTAL_LABEL = "All"


def weekly_trends(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the post count and average views per week and content category.

    Weeks start on Monday. ``previous_posts`` is the post count of the preceding week.
    """
    daily_totals = facts.groupBy("date_key", "content_category").agg(
        F.count("*").alias("posts"), F.sum("views").alias("views")
    )
    weekly_stats = (
        daily_totals.join(dates.select("date_key", "date_full"), "date_key")
        .groupBy(week_start(F.col("date_full")).alias("week_start"), "content_category")
        .agg(
            F.sum("posts").alias("posts"),
            (F.sum("views") / F.sum("posts")).alias("avg_views"),
        )
    )
    week_window = Window.partitionBy("content_category").orderBy(
        F.unix_date("week_start")
    )
    previous_posts = F.sum("posts").over(week_window.rangeBetween(-7, -7))
    return weekly_stats.withColumn(
        "previous_posts", F.coalesce(previous_posts, F.lit(0))
    )


def engagement_cube(
    facts: DataFrame, channels: DataFrame, dates: DataFrame
) -> DataFrame:
    """Aggregate volume and engagement by channel type, month and content category, with subtotals.

    Facts are pre-aggregated before each join and before the cube expands the rows eightfold.
    """
    measures = ["posts", "media_posts", "total_views", "total_engagement"]
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    daily_totals = facts.groupBy("channel_key", "date_key", "content_category").agg(
        F.count("*").alias("posts"),
        F.count_if("has_media").alias("media_posts"),
        F.sum("views").alias("total_views"),
        F.sum("total_engagement").alias("total_engagement"),
    )
    month_lookup = dates.select(
        "date_key", format_year_month(F.col("date_full")).alias("post_month")
    )
    monthly_totals = (
        daily_totals.join(month_lookup, "date_key")
        .groupBy("channel_key", "post_month", "content_category")
        .agg(*sum_exprs)
    )
    channel_types = channels.select("channel_key", "channel_type")
    dimensions = ["channel_type", "post_month", "content_category"]
    return (
        join_aggregate(monthly_totals, channel_types, ["channel_key"], "inner")
        .cube(*dimensions)
        .agg(F.count_distinct("channel_key").alias("channels"), *sum_exprs)
        .fillna(SUBTOTAL_LABEL, dimensions)
        .select(*dimensions, "posts", "channels", *measures[1:])
    )


def channel_rolling_activity(staged: DataFrame, today: date) -> DataFrame:
    """Return rolling 7-day totals per channel for every day from its first post through yesterday.

    ``silent_days`` is the number of days since the channel's latest post. Each window partition
    holds one row per day, regardless of the channel's post volume.
    """
    end_date = to_calendar_date(utc_literal(today))
    active_days = (
        staged.filter(F.col("message_date") < end_date.cast("timestamp_ntz"))
        .groupBy(
            "channel_name", to_calendar_date(F.col("message_date")).alias("active_day")
        )
        .agg(F.count("*").alias("posts"), F.sum("views").alias("views"))
    )
    channel_window = Window.partitionBy("channel_name")
    next_active_day = F.coalesce(
        F.lead("active_day").over(channel_window.orderBy("active_day")), end_date
    )
    date_ranges = active_days.withColumn(
        "days", F.sequence("active_day", F.date_sub(next_active_day, 1))
    )
    all_days = date_ranges.select(
        "*", F.posexplode("days").alias("silent_days", "post_day")
    )
    posts, views = (
        F.when(F.col("silent_days") == 0, F.col(name)).otherwise(0)
        for name in ("posts", "views")
    )
    rolling_window = channel_window.orderBy("post_day").rowsBetween(-6, 0)
    return all_days.select(
        "channel_name",
        "post_day",
        posts.alias("posts"),
        F.sum(posts).over(rolling_window).alias("posts_7d"),
        F.sum(views).over(rolling_window).alias("views_7d"),
        "silent_days",
    )


def view_growth(fetches: DataFrame) -> DataFrame:
    """Compute each post's view growth between its first and last fetch with non-null views."""
    observations = (
        fetches.filter(F.col("views").isNotNull())
        .select(*POST_KEY_COLUMNS, "fetch_seq", "fetched_at", "views")
        .distinct()
    )
    elapsed_seconds = seconds_between(
        F.min_by("fetched_at", "fetch_seq"), F.max_by("fetched_at", "fetch_seq")
    )
    post_stats = observations.groupBy(*POST_KEY_COLUMNS).agg(
        F.count("*").alias("fetches"),
        F.min_by("views", "fetch_seq").alias("first_views"),
        F.max_by("views", "fetch_seq").alias("last_views"),
        (elapsed_seconds.cast("double") / 3600).alias("hours_observed"),
    )
    views_gained = F.col("last_views").cast("bigint") - F.col("first_views")
    hours = F.col("hours_observed")
    return post_stats.filter(F.col("fetches") > 1).select(
        *POST_KEY_COLUMNS,
        "fetches",
        "first_views",
        "last_views",
        views_gained.alias("views_gained"),
        hours,
        F.when(hours > 0, views_gained / hours).alias("views_per_hour"),
    )
