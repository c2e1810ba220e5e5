-- uses: well_formed_dates
SELECT coalesce(written_day, 'unknown') AS lake_day, r.* EXCLUDE (record_seq, landed_at)
FROM lake_records r LEFT JOIN well_formed_dates ON text = message_date
WHERE message_id <> 0 AND channel_name <> ''
QUALIFY row_number() OVER (PARTITION BY lake_day, channel_name, message_id ORDER BY record_seq) = 1
