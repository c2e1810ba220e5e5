"""Integer k-means clustering that assigns points using bisector tests instead of distances.

A point is closer to centroid ``b`` than to ``a`` if and only if it is on ``b``'s side of their
bisector: ``2 (b - a) . x > |b|^2 - |a|^2``. With the normal and threshold precomputed for every
pair, ``k - 1`` sign tests find the nearest of ``k`` centroids, and only that centroid's distance is
computed. The arithmetic is exact, so results don't depend on how the rows are partitioned.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.columns import unique_column_name, with_struct_fields
from shelfwatch.session import temporary_table

# Each task stores one normal vector per centroid pair. This caps their total size at 512 MB.
MAX_NORMAL_COMPONENTS = 1 << 26

_BIGINT_LIMIT = 1 << 63
_PARTIAL_SUMS_SCHEMA = "cluster int, dimension int, total decimal(38), count long"

Centroids = Sequence[Sequence[int]]


def cluster_vectors(
    vectors_df: DataFrame,
    clusters: int = 16,
    iterations: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """Cluster rows by ``embedding``, choosing the initial centroids by a hash of ``vec_id``.

    Adds ``cluster``, its integer ``centroid``, the squared ``distance`` to that centroid, and the
    sum of squared distances per cluster (``cluster_inertia``) and overall (``inertia``). Values
    that overflow 64 bits are null. Ties go to the centroid with the lowest index.

    Rows are dropped if the embedding is null, has the wrong length, or has a null or non-finite
    component. Duplicate rows are counted separately. The number of clusters never exceeds the
    number of rows, so empty input produces no clusters.
    """
    point_col = unique_column_name(vectors_df, "_point")
    valid_df = vectors_df.filter(is_valid_vector(F.col("embedding"), dimensions))
    quantized_df = valid_df.withColumn(point_col, quantize(F.col("embedding"), scale))
    with temporary_table(
        quantized_df.select("vec_id", F.col(point_col).alias("point"))
    ) as points_df:
        centroids = init_centroids(points_df, clusters, seed)
        for _ in range(iterations):
            centroids = update_centroids(points_df, centroids)
        inertias = _compute_inertias(points_df, centroids)
    total_inertia = None if None in inertias else _bigint_or_none(sum(inertias))
    cluster = F.col("cluster")
    cluster_columns = {
        "centroid": _typed_array_expr(
            [_array_sql(centroid) for centroid in centroids], "array<bigint>"
        )[cluster],
        "cluster_inertia": F.expr(_array_sql(inertias))[cluster],
        "inertia": F.lit(total_inertia).cast("long"),
    }
    return (
        with_struct_fields(quantized_df, nearest_centroid(point_col, centroids))
        .drop(point_col)
        .withColumns(cluster_columns)
    )


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that a vector has exactly ``dimensions`` components and that all are finite."""
    all_finite = F.forall(vector, lambda x: (F.abs(x) < float("inf")).eqNullSafe(True))
    return (F.size(vector) == dimensions) & all_finite


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it, clamping to the ``bigint`` range."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def init_centroids(points_df: DataFrame, clusters: int, seed: int) -> Centroids:
    """Return the first ``clusters`` points, ordered by the SHA-256 hash of ``<seed>:<vec_id>``.

    Null IDs sort last, and duplicate IDs are ordered by ``point``.
    """
    if clusters < 1:
        raise ValueError(f"clusters must be positive, not {clusters}")
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sorted_df = points_df.select(id_hash.alias("draw"), "point").orderBy(
        F.asc_nulls_last("draw"), "point"
    )
    return [row.point for row in sorted_df.take(clusters)]


def update_centroids(points_df: DataFrame, centroids: Centroids) -> Centroids:
    """Move each centroid to the floored mean of its points, leaving empty clusters unchanged.

    Points are pre-aggregated per partition, so each cluster shuffles one partial sum per partition
    and dimension regardless of its size.
    """
    _validate_bisector_size(centroids)
    partial_sums_df = points_df.select("point").mapInArrow(
        partial(_add_up, centroids), _PARTIAL_SUMS_SCHEMA
    )
    sums_df = partial_sums_df.groupBy("cluster", "dimension").agg(
        F.sum("total"), F.sum("count")
    )
    new_centroids = [list(centroid) for centroid in centroids]
    for cluster, dimension, total, count in sums_df.collect():
        new_centroids[cluster][dimension] = int(total) // count
    return new_centroids


def nearest_centroid(point: Column | str, centroids: Centroids) -> Column:
    """Return a struct of a quantized vector's nearest ``cluster`` and squared ``distance``."""
    _validate_bisector_size(centroids)

    @F.arrow_udf("cluster int, distance long")
    def assign_clusters(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bisectors = CentroidBisectors(centroids)
        for batch in filter(len, batches):
            assignments, distances = bisectors.play(_to_matrix(batch))
            if distances.dtype == object:
                distances = list(map(_bigint_or_none, distances))
            fields = [
                pa.array(assignments, pa.int32()),
                pa.array(distances, pa.int64()),
            ]
            yield pa.StructArray.from_arrays(fields, ["cluster", "distance"])

    return assign_clusters(point)


class CentroidBisectors:
    """Precomputed bisecting hyperplanes between each centroid and all lower-indexed centroids."""

    def __init__(self, centroids: Centroids):
        self.centroids = _widen_to_avoid_overflow(
            np.array(centroids, np.int64, ndmin=2)
        )
        squared_norms = (self.centroids**2).sum(axis=1)
        indices = range(len(self.centroids))
        self.normals = [2 * (self.centroids[i] - self.centroids[:i]) for i in indices]
        self.thresholds = [squared_norms[i] - squared_norms[:i] for i in indices]

    def play(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest centroid and the squared distance to it."""
        points = _widen_to_avoid_overflow(points)
        assignments = self.winners(points)
        return assignments, ((points - self.centroids[assignments]) ** 2).sum(axis=1)

    def winners(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid.

        The dtype of ``points`` must be wide enough to hold a squared distance. Each centroid is
        compared with the nearest one so far. A point on the bisector keeps the lower index.
        """
        assignments = np.zeros(len(points), np.intp)
        for candidate in range(1, len(self.centroids)):
            projections = np.einsum(
                "ij,ij->i", points, self.normals[candidate][assignments]
            )
            assignments[projections > self.thresholds[candidate][assignments]] = (
                candidate
            )
        return assignments


def _validate_bisector_size(centroids: Centroids) -> None:
    if len(centroids) * sum(map(len, centroids)) // 2 > MAX_NORMAL_COMPONENTS:
        raise ValueError(
            f"the bisectors of {len(centroids)} such centroids don't fit in a task"
        )


def _to_matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1)


def _add_up(
    centroids: Centroids, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign and sum a partition's points in Python, so only partial sums return to the JVM."""
    bisectors = CentroidBisectors(centroids)
    totals = np.zeros(bisectors.centroids.shape, object)
    counts = np.zeros(totals.shape, np.int64)
    for batch in filter(len, batches):
        points = _widen_to_avoid_overflow(_to_matrix(batch["point"]))
        assignments = bisectors.winners(points)
        cluster_ids, sizes = np.unique(assignments, return_counts=True)
        sums = np.add.reduceat(
            points[np.argsort(assignments)], np.cumsum(sizes) - sizes
        )
        totals[cluster_ids] += sums.astype(object)
        counts[cluster_ids] += sizes[:, None]
    non_empty = np.nonzero(counts)
    decimal_totals = pa.array(totals[non_empty].tolist(), pa.decimal128(38))
    columns = [
        *(index.astype(np.int32) for index in non_empty),
        decimal_totals,
        counts[non_empty],
    ]
    yield pa.record_batch(columns, ["cluster", "dimension", "total", "count"])


def _widen_to_avoid_overflow(points: np.ndarray) -> np.ndarray:
    """Convert to arbitrary-precision Python integers if a squared distance could overflow int64."""
    max_abs = max(int(points.max(initial=0)), -int(points.min(initial=0)))
    return (
        points
        if points.shape[1] * (2 * max_abs) ** 2 < _BIGINT_LIMIT
        else points.astype(object)
    )


def _compute_inertias(points_df: DataFrame, centroids: Centroids) -> list[int | None]:
    assigned_df = points_df.select(
        nearest_centroid("point", centroids).alias("found")
    ).select("found.*")
    distance = F.col("distance")
    inertia = F.when(F.bool_and(distance.isNotNull()), F.try_sum(distance))
    inertia_by_cluster = dict(assigned_df.groupBy("cluster").agg(inertia).collect())
    return [inertia_by_cluster.get(cluster, 0) for cluster in range(len(centroids))]


def _bigint_or_none(number: int) -> int | None:
    return number if number < _BIGINT_LIMIT else None


def _array_sql(numbers: Sequence[int | None]) -> str:
    """Build a single SQL array literal, avoiding one JVM call per element."""
    items = ", ".join("NULL" if number is None else f"{number}L" for number in numbers)
    return f"CAST(array({items}) AS array<bigint>)"


def _typed_array_expr(items: Sequence[str], element_type: str) -> Column:
    return F.expr(f"CAST(array({', '.join(items)}) AS array<{element_type}>)")
