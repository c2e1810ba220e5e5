SELECT channel_name, post_id, count(DISTINCT fetch_seq) AS fetches,
       arg_min(views, fetch_seq) AS first_views, arg_max(views, fetch_seq) AS last_views,
       last_views::BIGINT - first_views AS views_gained,
       (epoch_us(arg_max(fetched_at, fetch_seq)) - epoch_us(arg_min(fetched_at, fetch_seq)))
           / 3600e6 AS hours_observed,
       CASE WHEN hours_observed > 0 THEN views_gained / hours_observed END AS views_per_hour
FROM source_posts WHERE views IS NOT NULL
GROUP BY channel_name, post_id HAVING fetches > 1
