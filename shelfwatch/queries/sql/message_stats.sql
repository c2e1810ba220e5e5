SELECT count(*) AS total_messages, count(DISTINCT channel_name) AS channels,
       sum((has_media IS TRUE)::INT)::BIGINT AS with_media,
       sum((has_media IS NOT TRUE)::INT)::BIGINT AS without_media,
       coalesce(round(100 * sum(views) / count(views)) / 100, 0) AS average_views
FROM raw_messages
