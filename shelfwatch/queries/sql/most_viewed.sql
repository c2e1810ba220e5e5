SELECT message_id, row_number() OVER (ORDER BY views DESC NULLS LAST, message_id)::INT AS place,
       channel_name,
       CASE WHEN length(message_text) > 50 THEN message_text[:50] || '...' ELSE message_text END
           AS preview,
       views
FROM raw_messages WHERE message_text <> '' QUALIFY place <= 5
