WITH RECURSIVE posts AS (
    SELECT trim(channel_name, ' ') AS name, message_text FROM raw_messages WHERE name <> ''
),
ads AS (SELECT DISTINCT * FROM posts WHERE length(message_text) >= 100),
links AS (SELECT DISTINCT a.name AS near, b.name AS far FROM ads a JOIN ads b USING (message_text)),
reach AS (
    SELECT DISTINCT name, name AS reached FROM posts
    UNION
    SELECT name, far FROM reach JOIN links ON near = reached
)
SELECT name AS channel_name, network, count(*) OVER (PARTITION BY network) AS network_channels,
       (sum(messages) OVER (PARTITION BY network))::BIGINT AS network_messages
FROM (SELECT name, min(reached) AS network FROM reach GROUP BY name)
JOIN (SELECT name, count(*) AS messages FROM posts GROUP BY name) USING (name)
