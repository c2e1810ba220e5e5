SELECT member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS messages, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
       field_name IN ('message_id', 'channel_name', 'message_date', 'message_text', 'has_media',
                      'image_path', 'views', 'forwards', 'replies') AS is_known
FROM raw_messages, json_each(CASE WHEN NOT json_valid(raw_data) THEN '{}'
                                  WHEN json_type(raw_data) = 'OBJECT' THEN raw_data
                                  ELSE '{}' END) AS member
GROUP BY 1, 2
