SELECT channel_name, post_id, min(p.posted_at) AS posted_at, modified_at AS stored_at,
       CASE WHEN modified_at IS NULL THEN 'missing'
            WHEN modified_at > min(p.posted_at) + INTERVAL 24 HOUR THEN 'late'
            ELSE 'on_time' END AS status
FROM source_posts p
LEFT JOIN image_files ON image_path = 'images/' || channel_name || '/' || post_id || '.jpg'
WHERE media.photo AND p.posted_at IS NOT NULL
GROUP BY channel_name, post_id, modified_at
