SELECT category, count(*) AS images, count(*) FILTER (is_medical) AS medical_images,
       (sum(count(*)) OVER ())::BIGINT AS total_images
FROM image_detections GROUP BY category
