import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwatch.llm import clustering, queries
from shelfwatch.llm.clustering import CentroidBisectors, cluster_vectors
from shelfwatch.session import session_settings
from tests.comparing import assert_rows
from tests.llm.corpus import assert_matches_sql, table

RESULT_COLUMNS = (
    "vec_id",
    "cluster",
    "distance",
    "centroid",
    "cluster_inertia",
    "inertia",
)


def make_embeddings(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def find_nearest_centroid(point, centroids):
    distances = [
        sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def test_vector_clusters_matches_reference_sql(spark, dataset):
    result_df = queries.vector_clusters(spark, dataset)
    assert_matches_sql(result_df, queries.VECTOR_CLUSTERS_SQL, dataset)


@for_all(
    st.data(), st.sampled_from([2, 2**30, 2**63 - 1]), st.sampled_from([2, 2**63 - 1])
)
def test_bisectors_find_nearest_centroid_with_lowest_index_on_ties(
    data, centroid_bound, point_bound
):
    def vector_lists(bound):
        return st.lists(
            st.tuples(*[st.integers(-bound - 1, bound)] * 3), min_size=1, max_size=9
        )

    centroids = data.draw(vector_lists(centroid_bound))
    points = data.draw(vector_lists(point_bound))
    actual = zip(*CentroidBisectors(centroids).play(np.array(points)))
    assert list(actual) == [find_nearest_centroid(point, centroids) for point in points]


def test_update_centroids_floors_means_and_preserves_empty_clusters(spark):
    points_df = table(spark, [([-3, 1],), ([0, 2],)], point=pa.list_(pa.int64()))
    assert clustering.update_centroids(points_df, [[0, 0], [0, 0]]) == [[-2, 1], [0, 0]]


@pytest.mark.parametrize("reach", [50, 2**63 - 1])
def test_means_are_exact_across_batches_and_partitions(spark, reach):
    rng = random.Random(2)
    points = [[rng.randint(-reach, reach) for _ in range(3)] for _ in range(200)]
    centroids = points[:4]
    clusters = [
        [p for p in points if find_nearest_centroid(p, centroids)[0] == n]
        for n in range(4)
    ]
    expected = [
        [sum(values) // len(members) for values in zip(*members)]
        for members in clusters
    ]
    points_df = table(spark, [(point,) for point in points], point=pa.list_(pa.int64()))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert (
            clustering.update_centroids(points_df.repartition(3), centroids) == expected
        )


def test_result_is_independent_of_partitioning_with_skewed_vectors(
    spark, as_on_a_cluster
):
    rng = random.Random(1)
    rows = [
        (n, [rng.gauss(), rng.gauss()] if n % 3 else [0.5, 0.5]) for n in range(300)
    ]
    multi_partition_df, single_partition_df = (
        cluster_vectors(
            make_embeddings(spark, rows).repartition(num_partitions), 5, dimensions=2
        ).select(*RESULT_COLUMNS)
        for num_partitions in (7, 1)
    )
    assert_rows(multi_partition_df, single_partition_df.collect())


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (7, [1.0, -0.01]),
        (7, [1.0, -0.01]),
        (None, [0.0, 0.0]),
    ]
    colliding_columns = dict.fromkeys(
        ("point", "_point", "cluster", "inertia", "_fields"), F.lit("mine")
    )
    result_df = cluster_vectors(
        make_embeddings(spark, rows).withColumns(colliding_columns), dimensions=2
    )
    duplicate_row = (7, 0, 0, [64, -1], 0, 0, "mine", "mine")
    null_id_row = (None, 2, 0, [0, 0], 0, 0, "mine", "mine")
    assert_rows(
        result_df.select(*RESULT_COLUMNS, "point", "_point"),
        [duplicate_row, duplicate_row, null_id_row],
    )


def test_distance_and_inertia_are_null_on_int64_overflow(spark):
    rows = [(1, [2.0**40]), (2, [-(2.0**40)]), (3, [0.0])]
    result_df = cluster_vectors(
        make_embeddings(spark, rows), clusters=1, dimensions=1
    ).select(*RESULT_COLUMNS)
    assert_rows(
        result_df, [(n, 0, 0 if n == 3 else None, [0], None, None) for n in (1, 2, 3)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_no_rows_without_valid_vectors(spark, rows):
    assert (
        cluster_vectors(make_embeddings(spark, rows)).select(*RESULT_COLUMNS).collect()
        == []
    )


def test_raises_when_bisectors_exceed_task_memory_limit():
    with pytest.raises(ValueError, match="don't fit"):
        clustering.nearest_centroid("point", [[0] * 64] * 2000)
