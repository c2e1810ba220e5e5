-- uses: image_results
SELECT image_path, channel, message_id, category, is_medical, total_detections,
       array_to_string(list_transform(counts, lambda c: c.key || ':' || c.value), ',')
           AS object_counts,
       array_to_string(list_transform(best, lambda d: d.class), ',') AS top_classes
FROM image_results
