-- uses: accepted_records
SELECT *, count(*) OVER (PARTITION BY message_id) > 1 AS shares_id
FROM (
    SELECT * EXCLUDE (raw_data)
    FROM raw_messages ANTI JOIN accepted_records USING (channel_name, message_id)
    UNION ALL
    SELECT r.* EXCLUDE (record_seq, landed_at),
           coalesce(m.scraped_at, arg_min(landed_at, record_seq) OVER same_key)
    FROM accepted_records r LEFT JOIN raw_messages m USING (channel_name, message_id)
    WINDOW same_key AS (PARTITION BY channel_name, message_id)
    QUALIFY record_seq = max(record_seq) OVER same_key
)
