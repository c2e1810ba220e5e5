-- uses: stage_messages
WITH history AS (
    SELECT channel_name, message_date::DATE - DATE '2026-01-07' AS day, message_id
    FROM stage_messages WHERE day BETWEEN 0 AND 83
),
series AS (
    SELECT channel_name, day, count(message_id) AS posts
    FROM (SELECT DISTINCT channel_name, unnest(range(84)) AS day FROM history)
    LEFT JOIN history USING (channel_name, day) GROUP BY ALL
),
centred AS (
    SELECT *, avg(posts) OVER same_weekday AS mean_posts, avg(day) OVER same_weekday AS mean_day
    FROM series WINDOW same_weekday AS (PARTITION BY channel_name, day % 7)
),
fitted AS (
    SELECT *, regr_slope(posts - mean_posts, day - mean_day) OVER channel AS slope,
           (sum(posts) OVER channel)::BIGINT AS history_posts,
           mean_posts + slope * (day + 84 - mean_day) AS expected
    FROM centred WINDOW channel AS (PARTITION BY channel_name)
)
SELECT channel_name, DATE '2026-04-01' + day::INT AS forecast_day,
       CASE WHEN expected < 0.001 THEN 0 ELSE expected END AS expected_posts, history_posts
FROM fitted WHERE day < 7
