-- uses: upsert_messages
SELECT md5(name) AS channel_key, name AS channel_name, min(message_date) AS first_post_date,
       max(message_date) AS last_post_date, count(*) AS total_posts,
       round(100 * coalesce(sum(views), 0) / count(*)) / 100 AS avg_views,
       round(100 * count(*) / coalesce(date_sub('day', first_post_date, last_post_date) + 1, 1))
           / 100 AS posts_per_day,
       count(message_date) AS fact_rows,
       coalesce(sum(list_sum([views, forwards, replies])) FILTER (message_date IS NOT NULL), 0)
           ::BIGINT AS total_engagement
FROM (SELECT *, trim(channel_name, ' ') AS name FROM upsert_messages WHERE channel_name <> '')
GROUP BY name
