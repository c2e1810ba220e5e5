SELECT channel_name, min(posted_at) AS session_start, max(posted_at) AS session_end, count(*) AS posts
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY channel_name ORDER BY posted_at) AS session
    FROM (
        SELECT *, posted_at - INTERVAL 30 MINUTE
                   > lag(posted_at) OVER (PARTITION BY channel_name ORDER BY posted_at) AS opens
        FROM (SELECT DISTINCT channel_name, post_id, posted_at FROM source_posts)
        WHERE posted_at IS NOT NULL
    )
)
GROUP BY channel_name, session
