-- uses: staged_mentions
SELECT product, channel_name, count(*) AS mentions, count(*) FILTER (state = 'in') AS in_stock,
       count(*) FILTER (state = 'out') AS out_of_stock
FROM staged_mentions GROUP BY ALL
