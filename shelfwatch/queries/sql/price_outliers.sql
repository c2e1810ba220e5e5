-- uses: staged_mentions
SELECT product, channel_name, message_id, price,
       exp(avg(ln(price)) OVER (PARTITION BY product)) AS usual_price, price / usual_price AS ratio
FROM staged_mentions WHERE price > 0
QUALIFY ratio > 4 OR ratio < 0.25
