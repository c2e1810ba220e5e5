SELECT message_date::DATE AS post_day, count(*) AS messages, avg(views) AS avg_views
FROM raw_messages
WHERE channel_name = 'quelvora_pharma' AND message_date >= TIMESTAMP '2026-03-25'
GROUP BY post_day
