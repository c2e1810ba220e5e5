-- uses: image_results
SELECT channel, category, count(*) AS images, count(*) FILTER (is_medical) AS medical_images,
       sum(total_detections)::BIGINT AS detections, count(scraped_at) AS matched_images,
       coalesce(sum(views), 0)::BIGINT AS total_views
FROM image_results LEFT JOIN raw_messages USING (message_id) GROUP BY ALL
