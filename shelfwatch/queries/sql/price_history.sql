-- uses: staged_mentions
SELECT product, channel_name, row_number() OVER periods AS period_number, price,
       lag(price) OVER periods AS previous_price, min(message_date) AS valid_from,
       lead(min(message_date)) OVER periods AS valid_to, count(*) AS quotes
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY product, channel_name ORDER BY message_date, message_id
           ) AS number,
           number - row_number() OVER (
               PARTITION BY product, channel_name, price ORDER BY message_date, message_id
           ) AS run
    FROM staged_mentions WHERE price IS NOT NULL AND message_date IS NOT NULL
)
GROUP BY product, channel_name, price, run
WINDOW periods AS (PARTITION BY product, channel_name ORDER BY min(number))
