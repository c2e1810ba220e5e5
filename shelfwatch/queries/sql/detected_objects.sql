-- uses: image_results
SELECT image_path, object_index, message_id, found.class AS detected_class,
       found.confidence AS confidence_score, found.bbox[1] AS x1, found.bbox[2] AS y1,
       found.bbox[3] AS x2, found.bbox[4] AS y2, category AS image_category
FROM kept_objects JOIN image_results USING (image_path)
