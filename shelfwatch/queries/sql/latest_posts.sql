-- Each post as last fetched.
SELECT *, 'images/' || channel_name || '/' || post_id || '.jpg' AS target_path
FROM source_posts
QUALIFY row_number() OVER (PARTITION BY channel_name, post_id ORDER BY fetch_seq DESC) = 1
