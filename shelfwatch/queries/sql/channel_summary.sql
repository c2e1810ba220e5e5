SELECT channel_name, row_number() OVER (ORDER BY count(*) DESC, channel_name) AS place,
       count(*) AS messages, avg(views) AS avg_views, max(views) AS max_views,
       count(*) FILTER (has_media) AS with_media
FROM raw_messages GROUP BY channel_name
