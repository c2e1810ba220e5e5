-- uses: fct_image_detections
SELECT category_label, count(*) AS images, count(views) AS matched_images, avg(views) AS avg_views,
       avg(total_engagement) AS avg_engagement
FROM (
    SELECT * FROM fct_image_detections
    QUALIFY row_number() OVER (
        PARTITION BY replace(image_path, '\', '/') ORDER BY processed_at DESC, detection_id DESC
    ) = 1
)
GROUP BY category_label
