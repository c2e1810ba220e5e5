-- uses: load_serving_table, product_list
WITH served AS MATERIALIZED (
    SELECT *, message_date::DATE AS post_day,
           translate(message_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM load_serving_table
), channels AS (
    SELECT channel_name, count(*) AS messages, avg(views) AS avg_views, max(views) AS max_views,
           count(*) FILTER (has_media) AS with_media
    FROM served GROUP BY channel_name
), ranked_channels AS (
    SELECT *, row_number() OVER (ORDER BY messages DESC, channel_name NULLS FIRST) AS place
    FROM channels
), media_shares AS (
    SELECT channel_name, messages AS total_messages, with_media,
           round(10000 * with_media / messages) / 100 AS media_percentage,
           row_number() OVER (ORDER BY media_percentage DESC, channel_name NULLS FIRST) AS place
    FROM channels
), mentioned AS (
    SELECT product, list_place, count(*) AS mentions,
           coalesce(round(100 * sum(views) / count(views)) / 100, 0) AS avg_views,
           coalesce(round(100 * sum(forwards) / count(forwards)) / 100, 0) AS avg_forwards
    FROM served JOIN product_list ON contains(folded, lower(product)) GROUP BY product, list_place
), keywords AS (
    SELECT product AS keyword, list_place, mentions FROM mentioned WHERE list_place <= 7
), products AS (
    SELECT * EXCLUDE (list_place), row_number() OVER (ORDER BY mentions DESC, list_place) AS place,
           count(*) OVER () AS total_products_mentioned
    FROM mentioned QUALIFY place <= 10
), viewed AS (
    SELECT message_id, views, row_number() OVER (ORDER BY views DESC NULLS LAST, message_id) AS place
    FROM served WHERE message_text <> '' QUALIFY place <= 5
), matches AS (
    SELECT *, count(*) OVER () AS total_results
    FROM (
        SELECT message_id, views, row_number() OVER (ORDER BY views DESC NULLS LAST, message_id) AS place
        FROM served WHERE contains(folded, 'paracetamol') QUALIFY place <= 20
    )
), stats AS (
    SELECT count(*) AS total_messages, count(DISTINCT channel_name) AS channels,
           sum(has_media::INT) AS with_media, sum((NOT has_media)::INT) AS without_media,
           coalesce(round(100 * sum(views) / count(views)) / 100, 0) AS average_views
    FROM served
), media AS (
    SELECT count(*) FILTER (has_media) AS with_media, count(*) FILTER (NOT has_media) AS without_media,
           coalesce(round(100 * sum(views) FILTER (has_media) / count(views) FILTER (has_media)) / 100, 0)
               AS avg_views_with_media,
           coalesce(
               round(100 * sum(views) FILTER (NOT has_media) / count(views) FILTER (NOT has_media)) / 100, 0
           ) AS avg_views_without_media,
           coalesce(round(100 * sum(views) / count(views)) / 100, 0) AS avg_views_all
    FROM served
), activity AS (
    SELECT * REPLACE (coalesce(messages, 0) AS messages)
    FROM (
        SELECT count(*) AS total_messages,
               coalesce(round(100 * sum(views) / count(views)) / 100, 0) AS overall_avg_views,
               coalesce(max(views), 0) AS max_views, count(*) FILTER (has_media) AS media_count
        FROM served WHERE channel_name = 'quelvora_pharma' GROUP BY channel_name
    ) LEFT JOIN (
        SELECT post_day, count(*) AS messages, avg(views) AS avg_views FROM served
        WHERE channel_name = 'quelvora_pharma' AND post_day >= DATE '2026-03-25' GROUP BY post_day
    ) ON true
), trend AS (
    SELECT post_day, count(*) AS messages, avg(views) AS avg_views,
           sum(count(*)) OVER () AS period_messages
    FROM served WHERE post_day >= DATE '2026-03-25' GROUP BY post_day
), answers(report, key, fields) AS (
    SELECT 'channel_summary', 'channel_name', to_json(r) FROM ranked_channels r
    UNION ALL SELECT 'keyword_mentions', 'keyword', to_json(r) FROM keywords r
    UNION ALL SELECT 'most_viewed', 'message_id', to_json(r) FROM viewed r
    UNION ALL SELECT 'message_stats', '-', to_json(r) FROM stats r
    UNION ALL SELECT 'top_products', 'product', to_json(r) FROM products r
    UNION ALL SELECT 'channel_activity', 'post_day', to_json(r) FROM activity r
    UNION ALL SELECT 'search_messages', 'message_id', to_json(r) FROM matches r
    UNION ALL SELECT 'visual_overall', '-', to_json(r) FROM media r
    UNION ALL SELECT 'visual_by_channel', 'channel_name', to_json(r) FROM media_shares r
    UNION ALL SELECT 'daily_trends', 'post_day', to_json(r) FROM trend r
)
SELECT report, fields ->> key AS item, measure, (fields ->> measure)::DOUBLE AS value
FROM answers, unnest(json_keys(fields)) measures(measure) WHERE measure <> key
