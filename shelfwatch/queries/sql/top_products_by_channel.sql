-- uses: text_mentions
SELECT channel_name, product,
       row_number() OVER (PARTITION BY channel_name ORDER BY count(*) DESC, list_place)::INT AS place,
       count(*) AS mentions, coalesce(round(100 * sum(views) / count(views)) / 100, 0) AS avg_views,
       count(*) OVER (PARTITION BY channel_name)::INT AS total_products_mentioned
FROM raw_messages JOIN text_mentions ON text = message_text
GROUP BY channel_name, product, list_place QUALIFY place <= 10
