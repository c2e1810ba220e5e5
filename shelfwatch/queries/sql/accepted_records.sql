-- uses: well_formed_dates
-- The arriving records that the raw table takes, with their dates in UTC.
SELECT DISTINCT r.* REPLACE (utc AS message_date)
FROM lake_records r LEFT JOIN well_formed_dates ON text = r.message_date
WHERE message_id IS NOT NULL AND length(channel_name) <= 100
