-- uses: image_results
-- The image results as rows of the detection table.
SELECT (SELECT coalesce(max(detection_id), 0) FROM image_detections)
           + row_number() OVER (ORDER BY image_path) AS detection_id,
       message_id, channel AS channel_name, image_path, category, is_medical, total_detections,
       to_json(map_from_entries(counts))::VARCHAR AS object_counts,
       to_json(best)::VARCHAR AS top_objects, TIMESTAMP '2026-04-01' AS processed_at
FROM image_results
