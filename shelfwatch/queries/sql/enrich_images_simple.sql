-- uses: image_results
SELECT message_id, channel, image_path, category, total_detections,
       array_to_string(list_sort(list_distinct(classes)), ',') AS object_classes
FROM image_results WHERE regexp_matches(image_path, '\.(jpg|jpeg|png)$')
