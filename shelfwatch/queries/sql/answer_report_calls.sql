-- uses: message_stats, text_mentions, visual_overall, visual_by_channel, image_analysis
WITH products AS (
    SELECT product, row_number() OVER (ORDER BY count(*) DESC, list_place) AS place,
           count(*) AS mentions, coalesce(round(100 * sum(views) / count(views)) / 100, 0) AS avg_views,
           coalesce(round(100 * sum(forwards) / count(forwards)) / 100, 0) AS avg_forwards,
           count(*) OVER () AS total_products_mentioned
    FROM raw_messages JOIN text_mentions ON text = message_text
    WHERE channel_name = 'brindavo_cosmetics'
    GROUP BY product, list_place QUALIFY place <= 3
), of_channel AS (
    SELECT * FROM raw_messages WHERE channel_name = 'Ostrevik_Medical'
), activity AS (
    SELECT * REPLACE (coalesce(messages, 0) AS messages)
    FROM (
        SELECT count(*) AS total_messages,
               coalesce(round(100 * sum(views) / count(views)) / 100, 0) AS overall_avg_views,
               coalesce(max(views), 0) AS max_views, count(*) FILTER (has_media) AS media_count
        FROM of_channel GROUP BY channel_name
    ) LEFT JOIN (
        SELECT message_date::DATE AS post_day, count(*) AS messages, avg(views) AS avg_views
        FROM of_channel WHERE message_date >= TIMESTAMP '2026-03-02' GROUP BY post_day
    ) ON true
), matches AS (
    SELECT *, count(*) OVER () AS total_results
    FROM (
        SELECT message_id, views, row_number() OVER (ORDER BY views DESC NULLS LAST, message_id) AS place
        FROM raw_messages
        WHERE channel_name = 'brindavo_cosmetics' AND regexp_matches(message_text, '(?is)cre.m')
        QUALIFY place <= 25
    )
), trend AS (
    SELECT message_date::DATE AS post_day, count(*) AS messages, avg(views) AS avg_views,
           sum(count(*)) OVER () AS period_messages
    FROM raw_messages WHERE message_date >= TIMESTAMP '2026-03-18' GROUP BY post_day
), answers(call_no, report, key, fields) AS (
    SELECT 1, 'message_stats', '-', to_json(r) FROM message_stats r
    UNION ALL SELECT 2, 'top_products', 'product', to_json(r) FROM products r
    UNION ALL SELECT 3, 'channel_activity', 'post_day', to_json(r) FROM activity r
    UNION ALL SELECT 4, 'search_messages', 'message_id', to_json(r) FROM matches r
    UNION ALL SELECT 5, 'visual_overall', '-', to_json(r) FROM visual_overall r
    UNION ALL SELECT 6, 'visual_by_channel', 'channel_name', to_json(r) FROM visual_by_channel r
    UNION ALL SELECT 7, 'daily_trends', 'post_day', to_json(r) FROM trend r
    UNION ALL SELECT 8, 'image_analysis', 'category', to_json(r) FROM image_analysis r
)
SELECT call_no, report, 'ok' AS status, fields ->> key AS item, measure,
       (fields ->> measure)::DOUBLE AS value
FROM answers, unnest(json_keys(fields)) measures(measure) WHERE measure <> key
UNION ALL
SELECT call_no, 'channel_activity', 'not_found', NULL, NULL, NULL
FROM (VALUES (3, 'Ostrevik_Medical'), (9, 'no_such_channel')) calls(call_no, channel_name)
ANTI JOIN raw_messages USING (channel_name)
UNION ALL
SELECT 10, 'top_products', 'invalid', NULL, NULL, NULL
