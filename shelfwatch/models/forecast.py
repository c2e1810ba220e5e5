"""Forecast each channel's posting volume."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import to_calendar_date, utc_literal

# A forecast below this is reported as 0.
MIN_EXPECTED_POSTS = 0.001


def forecast_posting_volume(
    staged: DataFrame, today: date, history_weeks: int = 12
) -> DataFrame:
    """Forecast each channel's daily post count for the seven days starting ``today``.

    Fits a least-squares model with one intercept per weekday and a linear trend to the daily counts
    of the last ``history_weeks``, counting days without posts as 0. Over whole weeks the fit has a
    closed form that needs only the posts per weekday and one weighted count, so a single
    aggregation fits all channels.
    """
    if history_weeks < 2:
        raise ValueError("a trend needs at least two weeks of history")
    end = to_calendar_date(utc_literal(today))
    start = F.date_sub(end, 7 * history_weeks)
    posted_at = F.col("message_date")
    day_index = F.datediff(to_calendar_date(posted_at), start)
    # The week's offset from the midpoint of the history, doubled to keep it an integer.
    centered_week = 2 * F.floor(day_index / 7) - (history_weeks - 1)
    channel_stats = (
        staged.filter(
            (posted_at >= start.cast("timestamp_ntz"))
            & (posted_at < end.cast("timestamp_ntz"))
        )
        .groupBy("channel_name")
        .agg(
            F.array(
                *(F.count_if(day_index % 7 == weekday) for weekday in range(7))
            ).alias("weekdays"),
            F.sum(centered_week).alias("lateness"),
            F.count("*").alias("history_posts"),
        )
    )
    # The weekly slope times the (n + 1) / 2 weeks from the history's midpoint to the forecast week.
    trend = 3 * F.col("lateness") / (7 * history_weeks * (history_weeks - 1))
    expected = F.col("weekday_posts") / history_weeks + trend
    return channel_stats.select(
        "*", F.posexplode("weekdays").alias("ahead", "weekday_posts")
    ).select(
        "channel_name",
        F.date_add(end, F.col("ahead")).alias("forecast_day"),
        F.when(expected >= MIN_EXPECTED_POSTS, expected)
        .otherwise(0.0)
        .alias("expected_posts"),
        "history_posts",
    )
