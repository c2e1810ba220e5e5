-- uses: staged_mentions
SELECT product, channel_name,
       first(message_id ORDER BY message_date, message_id) AS first_message_id,
       min(message_date) AS out_since, max(message_date) FILTER (state = 'in') AS back_at,
       (epoch_us(back_at) - epoch_us(out_since)) // 1000000 AS seconds_out,
       count(*) FILTER (state = 'out') AS notices
FROM (
    SELECT *, count(*) FILTER (state = 'in') OVER (
               PARTITION BY product, channel_name ORDER BY message_date DESC, message_id DESC
           ) AS returns_ahead
    FROM staged_mentions WHERE state IS NOT NULL AND message_date IS NOT NULL
)
GROUP BY product, channel_name, returns_ahead HAVING notices > 0
