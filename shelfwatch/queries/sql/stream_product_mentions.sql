-- uses: text_mentions
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, product,
       count(DISTINCT (channel_name, post_id)) AS posts, count(DISTINCT channel_name) AS channels
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, posted_at) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM source_posts JOIN text_mentions ON text = post_text WHERE posted_at IS NOT NULL
)
GROUP BY ALL
