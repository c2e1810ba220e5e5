-- uses: latest_posts
SELECT channel_name, posted_at::DATE AS post_day, count(*) AS posts, count(media) AS media_posts,
       coalesce(sum(views), 0)::BIGINT AS total_views, avg(views) AS avg_views
FROM latest_posts WHERE posted_at IS NOT NULL GROUP BY ALL
