-- uses: staged_mentions
SELECT product, channel_name, count(*) AS quotes, min(price) AS min_price, avg(price) AS avg_price,
       max(price) AS max_price
FROM staged_mentions WHERE price IS NOT NULL GROUP BY ALL
