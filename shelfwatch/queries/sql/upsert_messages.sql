-- uses: accepted_records
SELECT * EXCLUDE (raw_data), 'none' AS action
FROM raw_messages ANTI JOIN accepted_records USING (message_id)
UNION ALL
SELECT r.* EXCLUDE (record_seq, landed_at),
       coalesce(m.scraped_at, arg_min(landed_at, record_seq) OVER (PARTITION BY message_id)),
       CASE WHEN m.scraped_at IS NULL THEN 'insert'
            WHEN (r.channel_name, r.message_date, r.message_text, r.has_media, r.image_path,
                  r.views, r.forwards, r.replies) IS DISTINCT FROM
                 (m.channel_name, m.message_date, m.message_text, m.has_media, m.image_path,
                  m.views, m.forwards, m.replies) THEN 'update'
            ELSE 'none' END
FROM accepted_records r LEFT JOIN raw_messages m USING (message_id)
QUALIFY record_seq = max(record_seq) OVER (PARTITION BY message_id)
