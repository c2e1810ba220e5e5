-- uses: staged_mentions
SELECT *, median(price) OVER (PARTITION BY product) AS median_price,
       rank() OVER (PARTITION BY product ORDER BY price) AS price_rank
FROM (
    SELECT product, channel_name, message_id, message_date AS quoted_at, price
    FROM staged_mentions WHERE price IS NOT NULL AND message_date <= TIMESTAMP '2026-04-01'
    QUALIFY row_number() OVER (
        PARTITION BY product, channel_name ORDER BY message_date DESC, message_id DESC
    ) = 1
)
