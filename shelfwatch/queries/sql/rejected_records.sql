SELECT DISTINCT record_seq,
       CASE WHEN message_id IS NULL THEN 'null_id' WHEN channel_name IS NULL THEN 'null_channel'
            WHEN length(channel_name) > 100 THEN 'long_channel' END AS reason,
       landed_at, message_id, channel_name
FROM lake_records WHERE reason IS NOT NULL
