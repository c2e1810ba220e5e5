-- uses: upsert_messages, product_list
SELECT product, channel_name, message_date::DATE AS post_day, count(*) AS mentions,
       count(views) AS with_views, coalesce(sum(views), 0)::BIGINT AS total_views,
       count(forwards) AS with_forwards, coalesce(sum(forwards), 0)::BIGINT AS total_forwards
FROM upsert_messages JOIN product_list ON contains(
    translate(message_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), lower(product)
)
GROUP BY ALL
