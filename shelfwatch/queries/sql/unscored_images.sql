WITH files AS (
    SELECT *, replace(image_path, '\', '/') AS path FROM image_files
    WHERE regexp_matches(image_path, '\.(jpg|jpeg|png|gif|bmp)$')
),
outputs AS (SELECT replace(image_path, '\', '/') AS path, detections FROM detector_outputs),
loads AS (SELECT replace(image_path, '\', '/') AS path, processed_at FROM image_detections)
SELECT image_path, modified_at,
       CASE WHEN path IN (SELECT path FROM outputs) THEN 'failed'
            WHEN path IN (SELECT path FROM loads) THEN 'changed' ELSE 'new' END AS reason
FROM files
WHERE path NOT IN (SELECT path FROM outputs WHERE detections IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM loads WHERE loads.path = files.path AND processed_at >= modified_at)
