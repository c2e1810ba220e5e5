-- uses: lake_file_records
-- The records of the day folders that the raw table takes.
SELECT * FROM lake_file_records
WHERE in_day_folder AND message_id IS NOT NULL AND length(channel_name) <= 100
