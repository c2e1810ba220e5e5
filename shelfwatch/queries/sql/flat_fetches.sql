-- Every fetch as a flat record without a photo.
SELECT DISTINCT fetch_seq, fetched_at, post_id AS message_id, channel_name,
       replace(strftime(posted_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS message_date,
       coalesce(post_text, '') AS message_text, media IS NOT NULL AS has_media,
       NULL::VARCHAR AS image_path, views, forwards, coalesce(p.replies.replies, 0) AS replies
FROM source_posts p
