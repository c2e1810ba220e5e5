"""Test column expressions against hand-computed values and plain Python equivalents."""

import re
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.functions import dates, detections, json_values, keys, numbers, text
from shelfwatch.operators.staging import channel_type
from tests.building import parse_timestamp, found

FEW_LARGE_EXAMPLES = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(func, values, ddl="STRING"):
        df = spark.createDataFrame([(value,) for value in values], f"value {ddl}")
        return [row[0] for row in df.select(func(F.col("value"))).collect()]

    return evaluate


@pytest.fixture(scope="module")
def expect(apply):
    def assert_cases(func, cases, ddl="STRING"):
        assert dict(zip(cases, apply(func, cases, ddl))) == cases

    return assert_cases


def test_channel_type_uses_first_matching_rule(expect):
    cases = {
        "medical_cosmetics": "Medical",
        "LOBELIA": "Cosmetics",
        "a_pharmacy": "Pharmaceutical",
    }
    expect(lambda _: channel_type("value"), {**cases, "": "Other"})


def test_content_category_matches_substrings(expect):
    cases = {
        "new price": "Pricing",
        "basketball": "Pricing",
        "OUT OF STOCK": "Availability",
    }
    expect(
        text.content_category,
        {**cases, "renew": "New Product", "wholesale": "Promotion"},
    )


def test_price_is_first_amount_followed_by_currency(expect):
    cases = {
        "1,250 Birr": 1250,
        "x60 for 42.50ETB or 9 birr": 42.5,
        "1,25 birr": 25,
        "007etb": 7,
    }
    expect(
        text.quoted_price, {**cases, "ETB 300": None, "9" * 100_000: None, None: None}
    )


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.lists(st.sampled_from(["1", "234", ",", ".", " ", "birr", "ETB"])),
        min_size=30,
    )
)
def test_price_matches_backtracking_regex(apply, token_lists):
    texts = ["".join(tokens) for tokens in token_lists]
    matches = [
        re.search(r"(?i)(\d+(,\d{3})*(\.\d+)?) *(birr|etb)", value) for value in texts
    ]
    expected = [match and float(match[1].replace(",", "")) for match in matches]
    assert apply(text.quoted_price, texts) == expected


def test_out_of_stock_phrases_take_precedence(expect):
    expect(
        text.stock_state,
        {"Unavailable": "out", "in stock, sold out": "out", "stock": None},
    )


@pytest.mark.parametrize(
    "query, cases",
    [
        ("AMOX", {"amoxicillin": True, "amo": False}),
        ("é", {"É": False, "café": True}),
        ("k", {"\N{KELVIN SIGN}": False, "K": True}),
        ("a_c", {"abc": True, "a\nc": True, "a😀c": True, "ac": False, "aİc": True}),
        ("a\\%", {"a\\": True, "a%": False}),
        ("a%" * 40 + "b", {"b" + "a" * 4000: False, "a" * 40 + "b": True}),
    ],
)
def test_search_ignores_ascii_case_only_and_supports_like_wildcards(
    expect, query, cases
):
    def matches_query(value):
        folded_value, (folded_query,) = text.fold_case(value, [query])
        return text.matches_search(folded_value, folded_query)

    expect(matches_query, cases)


def test_timestamps_convert_to_utc_but_lake_day_keeps_local_date(expect):
    invalid_values = [
        "",
        "2026",
        "2026-02-30",
        "2026-03-20T25:00:00",
        "2026-03-20T08:15",
        None,
    ]
    late_evening = "2026-06-28T23:30:00-03:00"
    expect(
        dates.parse_utc,
        {
            late_evening: parse_timestamp("2026-06-29 02:30"),
            **dict.fromkeys(invalid_values),
        },
    )
    expect(
        dates.lake_day,
        {late_evening: "2026-06-28", **dict.fromkeys(invalid_values, "unknown")},
    )


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.datetimes(
            datetime(1500, 1, 1),
            datetime(2500, 1, 1),
            timezones=st.integers(-1439, 1439).map(
                lambda m: timezone(timedelta(minutes=m))
            ),
        ),
        min_size=20,
    )
)
def test_iso_timestamps_round_trip_through_utc(apply, timestamps):
    iso_strings = [ts.isoformat() for ts in timestamps]
    expected = [ts.astimezone(timezone.utc).isoformat() for ts in timestamps]
    assert (
        apply(
            lambda value: dates.format_iso_timestamp(dates.parse_utc(value)),
            iso_strings,
        )
        == expected
    )


def test_weeks_start_on_monday_across_year_boundary(expect):
    cases = {
        parse_timestamp("2026-01-04 23:59"): date(2025, 12, 29),
        parse_timestamp("2026-01-05"): date(2026, 1, 5),
    }
    expect(dates.week_start, cases, "TIMESTAMP_NTZ")


def test_ratios_round_half_away_from_zero(apply):
    pairs = [
        (201, 200),
        (-201, 200),
        (1, 3),
        (0, 5),
        (2**63 - 1, 2**40),
        (1, 8),
        (-1, 800),
    ]
    expected = [
        float((Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for a, b in pairs
    ]
    ratios = apply(
        lambda v: numbers.rounded_ratio(v[0], v[1]), [*pairs, (1, 0)], "ARRAY<BIGINT>"
    )
    assert ratios == [*expected, None]


def test_surrogate_keys_are_md5(expect):
    expect(keys.surrogate_key, {"chemed": "851e447bf1b3cdf9cbaaaa8b93a04e14"})


def test_extracts_channel_and_message_id_from_path(expect):
    expect(keys.path_channel, {"a/b\\c/1.jpg": "c", "1.jpg": None})
    expect(
        keys.path_message_id,
        {"a\\007.jpg": 7, "12": 12, "1.2.jpg": None, "1/x.jpg": None},
    )


def test_is_json_accepts_only_a_single_strict_json_value(expect):
    valid = ["null", " 1 ", '""', "{}", '{"a": 1, "a": 2}']
    invalid = ["", "[1] x", "[1],[2]", "[1]]", "[1,]", "['a']", "[NaN]", "[01]"]
    expect(
        json_values.is_json,
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_detected_classes_determine_category_and_medical_flag(apply):
    class_lists = [
        ["person", "bottle"],
        ["box"],
        ["person", "cup"],
        ["pill"],
        ["Person"],
        [],
    ]
    image_detections = [[found(name) for name in names] for names in class_lists]
    expected_categories = [
        "promotional",
        "product_display",
        "lifestyle",
        "other",
        "other",
        "other",
    ]
    assert (
        apply(detections.image_category, image_detections, schemas.DETECTIONS)
        == expected_categories
    )
    expected_medical_flags = [True, False, False, True, False, False]
    assert (
        apply(detections.is_medical, image_detections, schemas.DETECTIONS)
        == expected_medical_flags
    )


def test_top_k_detections_preserves_input_order_for_ties(apply):
    image_detections = [
        found(name, score)
        for name, score in zip("fedcba", [0.3, 0.5, 0.9, 0.5, 0.3, 0.4])
    ]
    top_classes = apply(
        lambda v: detections.top_objects(v)["class"],
        [image_detections],
        schemas.DETECTIONS,
    )
    assert top_classes == [list("decaf")]


def test_rejects_out_of_range_confidence_threshold():
    with pytest.raises(ValueError):
        detections.ImageRules(threshold=25)
