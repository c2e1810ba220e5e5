"""Tests for report parameters, sort order and approximation error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import collection, products, profiles, reports, search
from shelfwatch.operators.staging import filter_dated, stage_messages
from shelfwatch.sources.dataset import read_table
from tests.building import parse_timestamp, make_dataframe, make_message
from tests.comparing import assert_matches_sql, assert_rows

TODAY = date(2026, 4, 1)


@pytest.fixture(scope="module")
def raw(spark):
    messages = [
        make_message(
            1,
            "Multivitamin",
            message_date=parse_timestamp("2026-03-25"),
            has_media=True,
            views=100,
        ),
        make_message(
            2, "zinc", message_date=parse_timestamp("2026-03-24 23:59"), views=20
        ),
        make_message(
            3, "ZINC cream", message_date=parse_timestamp("2026-05-01"), views=None
        ),
        make_message(4, "zinc", channel_name="quiet", message_date=None, views=None),
    ]
    return make_dataframe(spark, "raw_messages", messages)


@pytest.mark.parametrize(
    "report, arguments",
    [
        (reports.daily_trends, {"today": TODAY, "days": 0}),
        (reports.channel_activity, {"channel": "shop", "today": TODAY, "days": 31}),
        (products.top_products, {"limit": 0}),
        (products.top_products, {"limit": 51}),
        (products.top_products, {"products": []}),
        (search.search_messages, {"query": ""}),
        (search.search_messages, {"query": "zinc", "limit": 101}),
    ],
)
def test_invalid_arguments_raise_value_error(raw, report, arguments):
    with pytest.raises(ValueError):
        report(raw, **arguments)


def test_period_reports_are_sorted_and_include_future_dates(raw):
    expected_days = [date(2026, 3, 25), date(2026, 5, 1)]
    assert [
        row.post_day for row in reports.daily_trends(raw, TODAY).collect()
    ] == expected_days
    activity = reports.channel_activity(raw, "shop", TODAY).collect()
    assert [row.post_day for row in activity] == expected_days[::-1]
    assert reports.filter_trailing_days(raw, TODAY, days=8).count() == 3


def test_inactive_channel_returns_one_row_and_unknown_channel_returns_no_rows(raw):
    assert_rows(
        reports.channel_activity(raw, "quiet", TODAY), [(None, 0, None, 1, 0.0, 0, 0)]
    )
    assert reports.channel_activity(raw, "Shop", TODAY).isEmpty()


def test_media_averages_are_computed_per_group(raw):
    assert_rows(reports.visual_overall(raw), [(1, 3, 100.0, 20.0, 60.0)])


def test_tied_products_rank_in_list_order(raw):
    top_df = products.top_products(raw, limit=2).select(
        "product", "total_products_mentioned"
    )
    assert top_df.collect() == [("Vitamin", 3), ("Cream", 3)]


def test_top_products_filters_by_channel_and_product_list(raw):
    top_df = products.top_products(raw, channel="shop", products=["Zinc"])
    assert_rows(top_df.select("product", "mentions", "avg_views"), [("Zinc", 2, 20.0)])


def test_search_sorts_null_views_last(raw):
    matches_df = search.search_messages(raw, "z_nc", limit=2).select(
        "message_id", "total_results"
    )
    assert matches_df.collect() == [(2, 2), (3, 2)]
    assert search.search_messages(raw, "zinc", channel="quiet").first().message_id == 4


def test_search_batch_matches_sql_when_split_across_scans(
    spark, awkward, monkeypatch, caplog
):
    monkeypatch.setattr(search, "REQUESTS_PER_SCAN", 10)
    input_dfs = (
        read_table(spark, awkward, name) for name in ("raw_messages", "search_requests")
    )
    assert_matches_sql(search.search_batch(*input_dfs), "search_batch", awkward)
    assert "search request 0 is invalid: empty_query" in caplog.text


def test_parse_channels_uses_default_link_marker(spark):
    channel_lists_df = make_dataframe(
        spark, "channel_lists", [{"list_id": 1, "channels": "t.me/a/1, @b,t.me/"}]
    )
    assert_rows(
        collection.parse_channels(channel_lists_df),
        [(1, 0, "a", "a"), (1, 1, "@b", "b")],
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, datasets):
    raw_df = read_table(spark, str(datasets / "sf0.1"), "raw_messages")
    valid_df = filter_dated(stage_messages(raw_df.filter("views >= 0")))
    views_by_group = defaultdict(list)
    for channel_type, posted_at, views in valid_df.select(
        "channel_type", "message_date", "views"
    ).collect():
        views_by_group[channel_type, f"{posted_at:%Y-%m}"].append(views)
    rows = profiles.approx_view_percentiles(raw_df.repartition(8)).collect()
    assert len(rows) == len(views_by_group)
    for channel_type, month, count, *estimates in rows:
        values = sorted(views_by_group[channel_type, month])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.005) * count - 1


@pytest.mark.parametrize("kind", ["usual", "awkward"])
def test_coverage_estimates_are_within_five_percent(spark, datasets, awkward, kind):
    dataset = str(datasets / "sf0.1") if kind == "usual" else awkward
    fetches_df = read_table(spark, dataset, "source_posts")
    posts_by_day = defaultdict(list)
    for day, *post_key in fetches_df.select(
        F.expr("date(fetched_at)"), *collection.POST_KEY_COLUMNS
    ).collect():
        posts_by_day[day].append(tuple(post_key))
    rows = profiles.approx_collection_coverage(fetches_df).collect()
    assert {row.fetch_day for row in rows} == set(posts_by_day)
    for day, count, *estimates in rows:
        week_posts = [
            post_key
            for days_ago in range(7)
            for post_key in posts_by_day.get(day - timedelta(days_ago), [])
        ]
        exact_counts = []
        for posts in (posts_by_day[day], week_posts):
            exact_counts += [len(set(posts)), len({channel for channel, _ in posts})]
        assert count == len(posts_by_day[day])
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
