-- uses: accepted_file_records
SELECT r.* EXCLUDE (file_path, record_index, modified_at, in_day_folder, raw_data),
       coalesce(m.scraped_at, TIMESTAMP '2026-04-01') AS scraped_at,
       CASE WHEN m.scraped_at IS NULL THEN 'insert' ELSE 'update' END AS action,
       count(*) OVER (PARTITION BY message_id) AS versions
FROM accepted_file_records r LEFT JOIN raw_messages m USING (message_id)
WHERE starts_with(file_path, '2026-03-30/')
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY file_path DESC, record_index DESC) = 1
