SELECT origin, name AS channel_name, count(*) AS ads, avg(delay) / 3600e6 AS avg_delay_hours
FROM (
    SELECT name, first(name) OVER posters AS origin,
           epoch_us(min(message_date)) - epoch_us(first(min(message_date)) OVER posters) AS delay
    FROM (SELECT *, trim(channel_name, ' ') AS name FROM raw_messages)
    WHERE name <> '' AND length(message_text) >= 100 AND message_date IS NOT NULL
    GROUP BY message_text, name
    WINDOW posters AS (PARTITION BY message_text ORDER BY min(message_date), name)
)
WHERE name <> origin GROUP BY origin, name
