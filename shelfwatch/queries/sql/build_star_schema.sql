-- uses: dim_channels, dim_dates, fct_image_detections
SELECT 'stage_messages' AS model, 'view' AS kind, count(*) AS row_count,
       count(DISTINCT channel_name) AS channels, count(DISTINCT message_date::DATE) AS days
FROM stage_messages
UNION ALL
SELECT 'dim_channels', 'table', count(*), count(DISTINCT channel_key), NULL FROM dim_channels
UNION ALL
SELECT 'dim_dates', 'table', count(*), NULL, count(DISTINCT date_key) FROM dim_dates
UNION ALL
SELECT 'fct_messages', 'table', count(*), count(DISTINCT channel_key), count(DISTINCT date_key)
FROM fct_messages
UNION ALL
SELECT 'fct_image_detections', 'table', count(*), count(DISTINCT channel_key),
       count(DISTINCT date_key)
FROM fct_image_detections
