-- uses: text_mentions
SELECT product, entry.key AS detected_class, count(*) AS messages,
       sum(try_cast(entry.value AS BIGINT))::BIGINT AS objects, avg(views) AS avg_views
FROM (
    SELECT message_id, object_counts FROM image_detections
    QUALIFY row_number() OVER (
        PARTITION BY message_id ORDER BY processed_at DESC, detection_id DESC
    ) = 1
)
JOIN raw_messages USING (message_id)
JOIN text_mentions ON text = message_text,
json_each(CASE WHEN NOT json_valid(object_counts) THEN '{}'
               WHEN json_type(object_counts) = 'OBJECT' THEN object_counts ELSE '{}' END) AS entry
WHERE entry.type = 'UBIGINT' AND try_cast(entry.value AS BIGINT) > 0
GROUP BY ALL
