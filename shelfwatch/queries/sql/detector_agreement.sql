-- uses: image_results
SELECT old.category AS loaded_category, new.category, count(*) AS images,
       count(*) FILTER (new.is_medical > old.is_medical) AS became_medical,
       count(*) FILTER (new.is_medical < old.is_medical) AS ceased_medical,
       avg(new.total_detections::BIGINT - old.total_detections) AS avg_gain
FROM image_results new JOIN (
    SELECT *, replace(image_path, '\', '/') AS path FROM image_detections
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY processed_at DESC, detection_id DESC) = 1
) old ON path = replace(new.image_path, '\', '/')
GROUP BY ALL
