-- uses: upsert_messages, replace_detections
WITH messages AS (
    SELECT false AS merged, message_id, channel_name, message_date, views FROM raw_messages
    UNION ALL
    SELECT true, message_id, channel_name, message_date, views FROM upsert_messages
), detections AS (
    SELECT false AS merged, message_id FROM image_detections
    UNION ALL
    SELECT true, message_id FROM replace_detections
), staged AS (
    SELECT * FROM messages WHERE channel_name <> ''
), facts AS (
    SELECT * FROM staged WHERE message_date IS NOT NULL
), contents(object_name, merged, message_id, views) AS (
    SELECT 'raw_messages', merged, message_id, views FROM messages
    UNION ALL SELECT 'image_detections', merged, message_id, NULL FROM detections
    UNION ALL SELECT 'stage_messages', merged, message_id, views FROM staged
    UNION ALL SELECT 'dim_channels', merged, NULL, NULL FROM staged
              GROUP BY merged, trim(channel_name, ' ')
    UNION ALL SELECT 'dim_dates', merged, NULL,
                     unnest(range(max(message_date)::DATE - min(message_date)::DATE + 1))
              FROM facts GROUP BY merged
    UNION ALL SELECT 'fct_messages', merged, message_id, views FROM facts
    UNION ALL SELECT 'fct_image_detections', merged, message_id, views
              FROM detections LEFT JOIN facts USING (merged, message_id)
), shown AS (
    SELECT phase, object_name,
           phase = 'refreshed' OR (phase = 'loaded' AND object_name[:3] NOT IN ('dim', 'fct')) AS merged
    FROM unnest(['built', 'loaded', 'refreshed']) phases(phase),
         unnest(['raw_messages', 'image_detections', 'stage_messages', 'dim_channels', 'dim_dates',
                 'fct_messages', 'fct_image_detections']) objects(object_name)
)
SELECT phase, object_name, count(c.merged) AS row_count,
       CASE WHEN object_name NOT LIKE 'dim%' THEN count(DISTINCT message_id) END AS message_ids,
       CASE WHEN object_name NOT LIKE 'dim%' AND object_name <> 'image_detections'
            THEN coalesce(sum(views), 0)::BIGINT END AS total_views
FROM shown LEFT JOIN contents c USING (object_name, merged)
GROUP BY phase, object_name
