SELECT detection_id,
       CASE WHEN m.message_id IS NULL THEN 'no_message'
            WHEN m.channel_name = '' OR message_date IS NULL THEN 'not_in_fact'
            WHEN trim(d.channel_name, ' ') <> trim(m.channel_name, ' ') THEN 'other_channel'
       END AS problem,
       d.message_id, d.channel_name, d.image_path, m.channel_name AS message_channel
FROM image_detections d LEFT JOIN raw_messages m ON d.message_id = m.message_id
WHERE d.message_id IS NOT NULL AND problem IS NOT NULL
