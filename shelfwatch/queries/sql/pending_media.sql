-- uses: latest_posts
SELECT channel_name, post_id AS message_id, posted_at, target_path
FROM latest_posts
WHERE media.photo AND target_path NOT IN (SELECT image_path FROM image_files)
