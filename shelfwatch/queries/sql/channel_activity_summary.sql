SELECT channel_name, count(*) AS total_messages,
       coalesce(round(100 * sum(views) / count(views)) / 100, 0) AS overall_avg_views,
       coalesce(max(views), 0) AS max_views, count(*) FILTER (has_media) AS media_count
FROM raw_messages WHERE channel_name = 'quelvora_pharma' GROUP BY channel_name
