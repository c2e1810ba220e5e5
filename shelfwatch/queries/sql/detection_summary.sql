-- uses: image_results
SELECT count(*) AS total_images_processed,
       count(*) FILTER (category = 'promotional') AS promotional,
       count(*) FILTER (category = 'product_display') AS product_display,
       count(*) FILTER (category = 'lifestyle') AS lifestyle,
       count(*) FILTER (category = 'other') AS other,
       count(*) FILTER (is_medical) AS medical_images,
       coalesce(sum(len(kept)), 0)::BIGINT AS total_detections,
       coalesce(avg(len(kept)), 0) AS avg_detections_per_image
FROM image_results
