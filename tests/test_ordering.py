"""Tests comparing the distributed ordering operators with an in-memory sort."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators.ordering import with_row_number, collapse_runs, top_per_group
from tests.comparing import assert_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_rows_are_numbered_across_partitions(spark):
    rows = [(i % 3 or None, i) for i in range(500)]
    df = spark.createDataFrame(rows, "score INT, name INT")
    numbered_df = with_row_number(df, [F.desc("score"), "name"], "place")
    assert numbered_df.rdd.getNumPartitions() > 1
    sorted_rows = sorted(rows, key=lambda row: (-(row[0] or 0), row[1]))
    assert numbered_df.collect() == [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.parametrize("limit", [3, 2000])
def test_top_per_group_handles_skewed_group(spark, limit):
    df = spark.range(5002).select((F.col("id") < 5000).alias("is_hot"), "id")
    hot_key_rows = [(True, 5000 - rank, rank) for rank in range(1, limit + 1)]
    top_df = top_per_group(df, ["is_hot"], [F.desc("id")], limit)
    assert_rows(top_df, [*hot_key_rows, (False, 5001, 1), (False, 5000, 2)])


@pytest.mark.parametrize("chance_of_change", [0, 0.01, 0.5, 1])
def test_runs_are_merged_across_chunks(spark, chance_of_change):
    rng, value, events = random.Random(1), 0, []
    for time in range(600):
        if rng.random() < chance_of_change:
            value = rng.choice([None, 0, 1])
        events.append(
            (rng.choice(["a", "hot", "hot", "hot", f"rare{time}"]), time, value)
        )

    expected = []
    for key, rows in groupby(sorted(events), lambda event: event[0]):
        runs = [list(run) for _, run in groupby(rows, lambda event: event[2])]
        run_starts = [None, *((run[0][2], run[0][1]) for run in runs), None]
        for run_number, run in enumerate(runs, 1):
            adjacent_starts = run_starts[run_number - 1], run_starts[run_number + 1]
            expected.append(
                (key, *run_starts[run_number], run_number, len(run), *adjacent_starts)
            )

    rows = spark.createDataFrame(events, "key STRING, time INT, value INT")
    assert (
        collapse_runs(rows, ["key"], ["time"], "value").orderBy("key", "time").collect()
        == expected
    )
