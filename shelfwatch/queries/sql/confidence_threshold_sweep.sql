-- uses: image_results
SELECT r.threshold_percent, r.category, count(*) AS images,
       count(*) FILTER (r.is_medical) AS medical_images,
       sum(r.total_detections)::BIGINT AS detections,
       count(*) FILTER (r.category <> usual.category) AS changed_images
FROM results_by_threshold r JOIN image_results usual USING (image_path) GROUP BY ALL
