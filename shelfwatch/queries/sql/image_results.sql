-- uses: results_by_threshold, kept_objects, image_paths
-- Each image's result at the usual threshold, with its counts and best detections as lists.
SELECT * REPLACE (coalesce(counts, []) AS counts, coalesce(best, []) AS best)
FROM results_by_threshold
JOIN image_paths USING (image_path)
LEFT JOIN (
    SELECT image_path, list({key: class, value: objects} ORDER BY first_seen) AS counts
    FROM (
        SELECT image_path, found.class AS class, count(*) AS objects, min(object_index) AS first_seen
        FROM kept_objects GROUP BY ALL
    ) GROUP BY image_path
) USING (image_path)
LEFT JOIN (
    SELECT image_path, list(found ORDER BY found.confidence DESC, object_index)[:5] AS best
    FROM kept_objects GROUP BY image_path
) USING (image_path)
WHERE threshold_percent = 25
