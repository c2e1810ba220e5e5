-- uses: stage_messages
SELECT md5(message_id || '-' || message_date::VARCHAR) AS message_key, message_id,
       md5(channel_name) AS channel_key, md5(strftime(message_date, '%Y-%m-%d')) AS date_key,
       message_text, message_length, views, forwards, replies, has_media, image_path,
       message_length > 0 AS has_text, views::BIGINT + forwards + replies AS total_engagement,
       CASE WHEN regexp_matches(lower(message_text), 'price|birr|etb') THEN 'Pricing'
            WHEN regexp_matches(lower(message_text), 'available|stock') THEN 'Availability'
            WHEN regexp_matches(lower(message_text), 'new|arrival') THEN 'New Product'
            WHEN regexp_matches(lower(message_text), 'discount|sale|promo') THEN 'Promotion'
            ELSE 'General' END AS content_category,
       TIMESTAMP '2026-04-01' AS updated_at
FROM stage_messages WHERE message_date IS NOT NULL
