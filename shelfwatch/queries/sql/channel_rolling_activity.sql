-- uses: stage_messages
WITH past AS (
    SELECT channel_name, message_date::DATE AS day, views
    FROM stage_messages WHERE message_date < TIMESTAMP '2026-04-01'
)
SELECT channel_name, post_day, count(*) FILTER (day = post_day) AS posts,
       count(*) FILTER (day > post_day - 7) AS posts_7d,
       coalesce(sum(views) FILTER (day > post_day - 7), 0)::BIGINT AS views_7d,
       (post_day - max(day))::INT AS silent_days
FROM (
    SELECT channel_name,
           unnest(generate_series(min(day), DATE '2026-03-31', INTERVAL 1 DAY))::DATE AS post_day
    FROM past GROUP BY channel_name
) JOIN past USING (channel_name)
WHERE day <= post_day GROUP BY channel_name, post_day
