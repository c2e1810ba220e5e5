SELECT message_id, channel_name FROM raw_messages WHERE has_media ORDER BY message_id LIMIT 20
