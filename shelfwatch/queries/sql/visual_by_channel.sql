SELECT channel_name, row_number() OVER (ORDER BY media_percentage DESC, channel_name) AS place,
       total_messages, with_media, media_percentage
FROM (
    SELECT channel_name, count(*) AS total_messages, count(*) FILTER (has_media) AS with_media,
           round(10000 * with_media / total_messages) / 100 AS media_percentage
    FROM raw_messages GROUP BY channel_name
)
