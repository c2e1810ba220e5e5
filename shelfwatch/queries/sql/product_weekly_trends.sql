-- uses: staged_mentions, dim_dates
SELECT product, week_start, count(message_id) AS mentions, count(DISTINCT channel_name) AS channels,
       avg(count(message_id)) OVER (
           PARTITION BY product ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
       ) AS baseline,
       mentions / nullif(baseline, 0) AS lift
FROM (
    SELECT DISTINCT date_trunc('week', date_full)::DATE AS week_start,
           unnest((SELECT list(product) FROM product_list)) AS product
    FROM dim_dates
)
LEFT JOIN (SELECT *, date_trunc('week', message_date)::DATE AS week_start FROM staged_mentions)
    USING (product, week_start)
GROUP BY product, week_start
