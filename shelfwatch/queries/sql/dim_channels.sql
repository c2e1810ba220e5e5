-- uses: stage_messages
SELECT md5(channel_name) AS channel_key, channel_name, max(channel_type) AS channel_type,
       min(message_date) AS first_post_date, max(message_date) AS last_post_date,
       count(*) AS total_posts, round(100 * sum(views) / count(*)) / 100 AS avg_views,
       (epoch_us(last_post_date) - epoch_us(first_post_date)) // 86400000000 + 1 AS days_active,
       round(100 * count(*) / coalesce(days_active, 1)) / 100 AS posts_per_day,
       TIMESTAMP '2026-04-01' AS updated_at
FROM stage_messages GROUP BY channel_name
