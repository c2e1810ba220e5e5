"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators.joins import join_aggregate, with_keys, without_keys
from shelfwatch.queries.index import all_queries
from shelfwatch.session import session_settings
from shelfwatch.sources.lake import scan_lake
from tests.building import make_record, write_tree

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def explain(capsys):
    def get_physical_plan(rows):
        rows.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_physical_plan


@pytest.fixture
def plan(spark, awkward, explain):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda query_name: explain(all_queries()[query_name](spark, awkward))


@pytest.mark.parametrize("name", ["stage_messages", "fct_messages", "detected_objects"])
def test_row_level_models_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("top_products", "message_text views forwards"),
        ("product_prices", "message_id channel_name message_text"),
        ("image_analysis", "category is_medical"),
        ("message_stats", "channel_name has_media views"),
        ("channel_activity", "channel_name message_date has_media views"),
        ("dim_channels", "message_id channel_name message_date views"),
        ("forecast_posting_volume", "message_id channel_name message_date"),
        ("search_batch", "message_id channel_name message_date message_text views"),
    ],
)
def test_reports_use_single_scan_with_column_pruning(plan, name, columns):
    plan_text = plan(name)
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert not re.search("Join|Cartesian|Python|Arrow", plan_text)


def test_filters_are_pushed_down_to_scan(plan):
    assert "GreaterThanOrEqual(message_date,2026-03-25T00:00)" in plan("daily_trends")
    assert "EqualTo(channel_name,quelvora_pharma)" in plan("channel_activity")


@pytest.mark.parametrize("name", ["search_messages", "most_viewed", "media_sample"])
def test_top_n_queries_avoid_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name) and "Exchange" not in plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "search_batch",
        "backfill_channel_posts",
        "normalize_posts",
        "pending_media",
        "engagement_by_image_category",
        "product_image_objects",
        "detector_agreement",
        "ad_origins",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    plan_text = plan(name)
    assert (
        len(re.findall(r"WindowGroupLimit .* Partial", plan_text))
        == plan_text.count("Window [")
        > 0
    )


def test_json_is_parsed_only_once(spark, tmp_path, explain, plan):
    records_df = scan_lake(
        spark, write_tree(tmp_path, {"day/a.json": [make_record(1)]})
    )
    assert explain(records_df).count("from_json(StructField") == 1
    assert plan("raw_data_key_profile").count("from_json(") == 1


def with_counts(rows, keys):
    return join_aggregate(rows, keys.groupBy("key").count(), ["key"])


@pytest.mark.parametrize("join", [with_keys, without_keys, with_counts])
def test_join_to_aggregate_splits_skewed_partition(spark, explain, join):
    scaled_down_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(9_000).select(
        skewed_key.alias("key"), F.md5(F.col("id").cast("string"))
    )
    with session_settings(spark, scaled_down_settings):
        joined_df = join(df, df.select("key"))
        joined_df.collect()
        assert "skew=true" in explain(joined_df)
