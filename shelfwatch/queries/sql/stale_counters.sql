SELECT channel_name, message_id, views, fetched_views,
       fetched_views::BIGINT - coalesce(views, 0) AS views_behind
FROM raw_messages JOIN (
    SELECT channel_name, post_id AS message_id, views AS fetched_views FROM source_posts
    QUALIFY row_number() OVER (PARTITION BY channel_name, post_id ORDER BY fetch_seq DESC) = 1
) USING (channel_name, message_id)
WHERE views_behind > 0
