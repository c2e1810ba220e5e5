-- uses: accepted_file_records
SELECT * EXCLUDE (file_path, record_index, raw_data, modified_at, in_day_folder),
       min(modified_at) OVER (PARTITION BY message_id) AS scraped_at
FROM accepted_file_records
QUALIFY row_number() OVER (
    PARTITION BY message_id ORDER BY modified_at DESC, file_path DESC, record_index DESC
) = 1
