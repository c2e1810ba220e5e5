-- uses: stage_messages
SELECT * FROM (
    SELECT unnest([
               CASE WHEN message_date IS NULL THEN 'null_date' END,
               CASE WHEN message_date > TIMESTAMP '2026-04-01' THEN 'future_date' END,
               CASE WHEN message_date IS NOT NULL AND views < 0 THEN 'negative_views' END,
               CASE WHEN message_date IS NOT NULL AND forwards < 0 THEN 'negative_forwards' END
           ]) AS check_name, message_id, channel_name, message_date, views, forwards
    FROM stage_messages
)
WHERE check_name IS NOT NULL
