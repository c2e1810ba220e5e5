SELECT count(*) FILTER (media) AS with_media, count(*) FILTER (NOT media) AS without_media,
       coalesce(round(100 * sum(views) FILTER (media) / count(views) FILTER (media)) / 100, 0)
           AS avg_views_with_media,
       coalesce(round(100 * sum(views) FILTER (NOT media) / count(views) FILTER (NOT media)) / 100, 0)
           AS avg_views_without_media,
       coalesce(round(100 * sum(views) / count(views)) / 100, 0) AS avg_views_all
FROM (SELECT views, has_media IS TRUE AS media FROM raw_messages)
