-- Sixteen integer clusters after three rounds, from the distance of every vector to every centroid.
WITH RECURSIVE points AS MATERIALIZED (
    SELECT
        row_number() OVER () AS place, vec_id,
        [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
centroids(round, cluster, centroid) AS (
    SELECT 0, row_number() OVER (ORDER BY sha256('1:' || vec_id), point) - 1 AS cluster, point
    FROM points
    QUALIFY cluster < 16
    UNION ALL
    (
        WITH members AS (
            SELECT point, min({
                distance: list_sum([(point[i] - centroid[i]) * (point[i] - centroid[i])
                    FOR i IN range(1, 65)]),
                cluster: cluster
            }).cluster AS cluster
            FROM points, centroids
            GROUP BY place, point
        ),
        sums AS (
            SELECT cluster, i, sum(point[i]) AS total, count(*) AS size
            FROM members, range(1, 65) AS dimensions(i)
            GROUP BY cluster, i
        ),
        means AS (
            SELECT cluster, list((total // size - (total % size < 0)::INT)::BIGINT ORDER BY i) AS mean
            FROM sums
            GROUP BY cluster
        )
        SELECT round + 1, cluster, coalesce(mean, centroid)
        FROM centroids LEFT JOIN means USING (cluster)
        WHERE round < 3
    )
),
assigned AS (
    SELECT
        vec_id, cluster, centroid,
        list_sum([(point[i] - centroid[i]) * (point[i] - centroid[i]) FOR i IN range(1, 65)])
            AS distance
    FROM points, centroids
    WHERE round = 3
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY distance, cluster) = 1
)
SELECT
    vec_id, cluster::INT AS cluster, distance::BIGINT AS distance,
    sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
