-- uses: text_mentions
SELECT product, row_number() OVER (ORDER BY count(*) DESC, list_place)::INT AS place,
       count(*) AS mentions, coalesce(round(100 * sum(views) / count(views)) / 100, 0) AS avg_views,
       coalesce(round(100 * sum(forwards) / count(forwards)) / 100, 0) AS avg_forwards,
       count(*) OVER ()::INT AS total_products_mentioned
FROM raw_messages JOIN text_mentions ON text = message_text
GROUP BY product, list_place QUALIFY place <= 10
