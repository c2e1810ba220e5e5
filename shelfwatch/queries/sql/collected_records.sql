-- uses: normalize_posts, parse_channel_lists
-- The 500 newest posts of each listed channel that can be landed.
SELECT * FROM (
    SELECT coalesce(message_date[:10], 'unknown') AS lake_day, *
    FROM normalize_posts
    WHERE channel_name IN (SELECT handle FROM parse_channel_lists)
    QUALIFY row_number() OVER (PARTITION BY channel_name ORDER BY message_id DESC) <= 500
)
WHERE message_id <> 0 AND channel_name <> ''
