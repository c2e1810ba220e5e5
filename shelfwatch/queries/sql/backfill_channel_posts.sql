-- uses: latest_posts, parse_channel_lists
SELECT channel_name, post_id AS message_id,
       row_number() OVER (PARTITION BY channel_name ORDER BY post_id DESC)::INT AS place,
       posted_at, views
FROM latest_posts
WHERE channel_name IN (SELECT handle FROM parse_channel_lists)
  AND posted_at > TIMESTAMP '2026-03-01' AND posted_at < TIMESTAMP '2026-03-29'
QUALIFY place <= 1000
