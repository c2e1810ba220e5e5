SELECT message_id, trim(m.channel_name, ' ') AS channel_name, message_date,
       coalesce(m.message_text, '') AS message_text, coalesce(has_media, false) AS has_media,
       image_path, coalesce(views, 0) AS views, coalesce(forwards, 0) AS forwards,
       coalesce(replies, 0) AS replies, scraped_at,
       length(coalesce(m.message_text, ''))::INT AS message_length,
       CASE WHEN regexp_matches(lower(m.channel_name), 'chemed|medical') THEN 'Medical'
            WHEN regexp_matches(lower(m.channel_name), 'lobelia|cosmetic') THEN 'Cosmetics'
            WHEN regexp_matches(lower(m.channel_name), 'tikvah|pharma') THEN 'Pharmaceutical'
            ELSE 'Other' END AS channel_type
FROM raw_messages m WHERE message_id IS NOT NULL AND m.channel_name <> ''
