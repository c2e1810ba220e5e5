"""Test queries against hand-computed results on small datasets with ties and nulls."""

from datetime import date, timedelta

import pytest

from shelfwatch.queries.index import all_queries
from tests.building import (
    NOW,
    parse_timestamp,
    make_source_post,
    found,
    make_message,
    write_dataset,
)
from tests.comparing import assert_rows

AD_TEXT = "serum " * 20


def march_timestamp(day):
    return parse_timestamp(f"2026-03-{day:02}")


def make_post(message_id, text, message_date, channel="shop", **fields):
    return make_message(
        message_id, text, message_date=message_date, channel_name=channel, **fields
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *messages, **tables):
        dataset = write_dataset(tmp_path / name, {"raw_messages": messages, **tables})
        return all_queries()[name](spark, dataset)

    return run_query


def test_current_offers(run):
    offers_df = run(
        "current_offers",
        make_post(1, "cream 99 birr", march_timestamp(2), "a"),
        make_post(2, "cream 10 birr", march_timestamp(2), " a "),
        make_post(3, "cream 1 birr", parse_timestamp("2026-04-01 00:00:01"), "a"),
        make_post(4, "cream 10 ETB", march_timestamp(1), "b"),
        make_post(5, "cream 2 birr", None, "b"),
        make_post(6, "cream 30 birr", NOW, "c"),
        make_post(7, "cream 1,000 birr", march_timestamp(1), "d"),
        make_post(8, "cream ETB 5", march_timestamp(9), "d"),
    )
    expected = [
        ("Cream", "a", 2, march_timestamp(2), 10.0, 20.0, 1),
        ("Cream", "b", 4, march_timestamp(1), 10.0, 20.0, 1),
        ("Cream", "c", 6, NOW, 30.0, 20.0, 3),
        ("Cream", "d", 7, march_timestamp(1), 1000.0, 20.0, 4),
    ]
    assert_rows(offers_df, expected)


def test_price_history(run):
    quotes = [
        (5, march_timestamp(1)),
        (5, march_timestamp(2)),
        (7, march_timestamp(3)),
        (5, march_timestamp(3)),
        (9, None),
    ]
    messages = (
        make_post(i, f"omega {price} birr", posted_at)
        for i, (price, posted_at) in enumerate(quotes)
    )
    expected = [
        ("Omega", "shop", 1, 5.0, None, march_timestamp(1), march_timestamp(3), 2),
        ("Omega", "shop", 2, 7.0, 5.0, march_timestamp(3), march_timestamp(3), 1),
        ("Omega", "shop", 3, 5.0, 7.0, march_timestamp(3), None, 1),
    ]
    assert_rows(
        run("price_history", *messages, make_post(9, None, march_timestamp(2))),
        expected,
    )


def test_stock_out_spells(run):
    restocked_at = parse_timestamp("2026-03-03 00:00:01.9")
    stock_outs_df = run(
        "stock_out_spells",
        make_post(1, "serum sold out", march_timestamp(1)),
        make_post(2, "serum", parse_timestamp("2026-03-01 12:00")),
        make_post(3, "serum NOT AVAILABLE", march_timestamp(2)),
        make_post(4, "serum available", restocked_at),
        make_post(5, "serum unavailable", restocked_at),
        make_post(6, "serum in stock", None),
    )
    expected = [
        (1, march_timestamp(1), restocked_at, 172_801, 2),
        (5, restocked_at, None, None, 1),
    ]
    assert_rows(stock_outs_df, [("Serum", "shop", *period) for period in expected])


def test_engagement_cube(run):
    cube_df = run(
        "engagement_cube",
        make_post(
            1,
            "price",
            march_timestamp(1),
            "a_pharma",
            views=10,
            forwards=2,
            has_media=True,
        ),
        make_post(2, "price", march_timestamp(2), "b_pharma", views=None, replies=1),
        make_post(3, None, march_timestamp(3), " a_pharma", views=-4),
        make_post(4, "price", None, "a_pharma"),
    )
    metrics_by_category = {
        "Pricing": (2, 2, 1, 10, 13),
        "General": (1, 1, 0, -4, -4),
        "All": (3, 2, 1, 6, 9),
    }
    expected = [
        (channel_type, month, category, *metrics)
        for channel_type in ("Pharmaceutical", "All")
        for month in ("2026-03", "All")
        for category, metrics in metrics_by_category.items()
    ]
    assert_rows(cube_df, expected)


def test_weekly_trends(run):
    days = ["2025-12-29", "2026-01-04 23:59", "2026-01-05", "2026-01-19", None]
    messages = (
        make_post(i, None, day and parse_timestamp(day), views=i or None)
        for i, day in enumerate(days)
    )
    expected = [
        (date(2025, 12, 29), "General", 2, 0.5, 0),
        (date(2026, 1, 5), "General", 1, 2.0, 2),
        (date(2026, 1, 19), "General", 1, 3.0, 0),
    ]
    assert_rows(run("weekly_trends", *messages), expected)


def test_product_weekly_trends(run):
    trends_df = run(
        "product_weekly_trends",
        make_post(1, None, march_timestamp(2)),
        make_post(2, "omega omega", march_timestamp(9), "a"),
        make_post(3, "OMEGA", march_timestamp(15), " a"),
        make_post(4, "omega", march_timestamp(23)),
        make_post(5, "omega", None),
    )
    expected = [(2, 0, 0, None, None), (9, 2, 1, 0.0, None), (16, 0, 0, 1.0, 0.0)]
    expected.append((23, 1, 1, 2 / 3, 1.5))
    assert trends_df.count() == 12 * 4
    omega_df = trends_df.filter("product = 'Omega'").drop("product")
    assert_rows(
        omega_df, [(date(2026, 3, day), *metrics) for day, *metrics in expected]
    )


def test_channel_rolling_activity(run):
    activity_df = run(
        "channel_rolling_activity",
        make_post(1, None, march_timestamp(23), views=5),
        make_post(2, None, march_timestamp(23), views=None),
        make_post(3, None, march_timestamp(29), views=2),
        make_post(4, None, NOW),
        make_post(5, None, None, "undated"),
    )
    expected = [
        (23, 2, 2, 5, 0),
        *(
            (23 + inactive_days, 0, 2, 5, inactive_days)
            for inactive_days in range(1, 6)
        ),
    ]
    expected += [(29, 1, 3, 7, 0), (30, 0, 1, 2, 1), (31, 0, 1, 2, 2)]
    assert_rows(
        activity_df,
        [("shop", date(2026, 3, day), *metrics) for day, *metrics in expected],
    )


def test_view_growth(run):
    source_posts = [
        *[make_source_post(1, 1, views=10, fetched_at=march_timestamp(1))] * 2,
        make_source_post(2, 1, views=4, fetched_at=parse_timestamp("2026-03-01 01:30")),
        make_source_post(3, 1, views=None),
        make_source_post(4, 2, views=1),
        make_source_post(5, 2, views=3),
        *[make_source_post(6, 3, views=1)] * 2,
    ]
    expected = [
        ("shop", 1, 2, 10, 4, -6, 1.5, -4.0),
        ("shop", 2, 2, 1, 3, 2, 0.0, None),
    ]
    assert_rows(run("view_growth", source_posts=source_posts), expected)


def test_forecast_posting_volume(run):
    """One channel posts only on Wednesdays; the other posts N times per day in week N."""
    start = parse_timestamp("2026-01-07")
    post_schedule = [("weekly", day) for day in range(-7, 91, 7)]
    post_schedule += [
        ("growing", day) for day in range(84) for _ in range(day // 7 + 1)
    ]
    messages = [
        make_post(i, None, start + timedelta(day), channel)
        for i, (channel, day) in enumerate(post_schedule)
    ]
    forecast_df = run(
        "forecast_posting_volume", *messages, make_post(-1, None, None, "undated")
    )
    expected = [
        ("weekly", date(2026, 4, day), float(day == 1), 12) for day in range(1, 8)
    ]
    expected += [("growing", date(2026, 4, day), 13.0, 7 * 78) for day in range(1, 8)]
    assert_rows(forecast_df, expected)


def test_price_outliers(run):
    prices = [1, 100, 100, 10_000, 0]
    messages = [
        make_post(i, f"lotion {price} birr", None) for i, price in enumerate(prices)
    ]
    expected = [
        ("Lotion", "shop", 0, 1.0, 100.0, 0.01),
        ("Lotion", "shop", 3, 1e4, 100.0, 100.0),
    ]
    assert_rows(run("price_outliers", *messages, make_post(9, None, None)), expected)


def test_ad_origins(run):
    origins_df = run(
        "ad_origins",
        make_post(1, AD_TEXT, march_timestamp(1), "b"),
        make_post(2, AD_TEXT, march_timestamp(1), "a"),
        make_post(3, AD_TEXT, march_timestamp(2), "c"),
        make_post(4, AD_TEXT, march_timestamp(9), "c"),
        make_post(5, AD_TEXT, None, "d"),
        make_post(6, f"{AD_TEXT}!", march_timestamp(1), "a"),
        make_post(7, f"{AD_TEXT}!", march_timestamp(3), "c"),
        make_post(8, "short", march_timestamp(1), "a"),
        make_post(9, "short", march_timestamp(2), "e"),
    )
    assert_rows(origins_df, [("a", "b", 1, 0.0), ("a", "c", 2, 36.0)])


def test_channel_list_gaps(run):
    texts = ["@shop, gone, gone", "gone", None]
    channel_lists = [
        {"list_id": list_id, "channels": text} for list_id, text in enumerate(texts)
    ]
    source_posts = [
        make_source_post(1, 1, post_text="@rumour @stray"),
        make_source_post(2, 2, post_text=None),
    ]
    source_posts += [
        make_source_post(seq, 7, channel_name="stray", post_text="@rumour")
        for seq in (3, 4)
    ]
    expected = [
        ("gone", 2, 0, 0, "no_posts"),
        ("stray", 0, 1, 1, "unlisted"),
        ("rumour", 0, 0, 2, "only_mentioned"),
    ]
    assert_rows(
        run(
            "channel_list_gaps", channel_lists=channel_lists, source_posts=source_posts
        ),
        expected,
    )


def test_detector_agreement(run):
    columns = "image_path", "category", "is_medical", "total_detections"
    detection_rows = [
        ("a/1.jpg", "other", True, 9),
        ("a\\1.jpg", "lifestyle", False, 3),
        ("a/2.jpg", None, None, None),
        ("a/3.jpg", "other", False, 0),
    ]
    agreement_df = run(
        "detector_agreement",
        image_detections=[
            {
                "detection_id": detection_id,
                "processed_at": NOW,
                **dict(zip(columns, row)),
            }
            for detection_id, row in enumerate(detection_rows)
        ],
        detector_outputs=[
            {
                "image_path": "a/1.jpg",
                "detections": [found("bottle"), found("person", 0.2)],
            },
            {"image_path": "a/2.jpg", "detections": None},
        ],
    )
    expected = [
        ("lifestyle", "product_display", 1, 1, 0, -2.0),
        (None, "other", 1, 0, 0, None),
    ]
    assert_rows(agreement_df, expected)


def test_collect_to_marts(run):
    """Both channels have post ID 1 on the same day; deduplication keeps the channel that sorts last."""
    source_posts = [
        make_source_post(1, 1, channel_name="a", views=100),
        make_source_post(2, 1, channel_name="b", views=1),
        make_source_post(3, 1, channel_name="b", views=5, forwards=2),
        make_source_post(4, 2, channel_name="a", posted_at=None, views=9),
        make_source_post(5, 3, channel_name="unlisted"),
    ]
    reconciled_df = run(
        "collect_to_marts",
        channel_lists=[{"list_id": 1, "channels": "a, @b, silent"}],
        source_posts=source_posts,
        detector_outputs=[
            {"image_path": f"images/a/{post_id}.jpg"} for post_id in (1, 2)
        ],
    )
    assert_rows(reconciled_df, [("a", 2, 1, 0, 0, 0), ("b", 1, 1, 1, 7, 1)])
