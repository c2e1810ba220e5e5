SELECT channel_name, count(*) AS messages FROM raw_messages GROUP BY channel_name
