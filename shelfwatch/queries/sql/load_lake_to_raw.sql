-- uses: accepted_file_records
SELECT * FROM raw_messages ANTI JOIN accepted_file_records USING (message_id)
UNION ALL BY NAME
SELECT r.* EXCLUDE (file_path, record_index, modified_at, in_day_folder),
       coalesce(m.scraped_at, TIMESTAMP '2026-04-01') AS scraped_at
FROM accepted_file_records r LEFT JOIN raw_messages m USING (message_id)
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY file_path DESC, record_index DESC) = 1
