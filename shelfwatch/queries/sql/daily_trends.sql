SELECT message_date::DATE AS post_day, count(*) AS messages, avg(views) AS avg_views,
       (sum(count(*)) OVER ())::BIGINT AS period_messages
FROM raw_messages WHERE message_date >= TIMESTAMP '2026-03-25' GROUP BY post_day
