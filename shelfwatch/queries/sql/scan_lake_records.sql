-- uses: lake_file_records
SELECT * EXCLUDE (raw_data, modified_at, in_day_folder) FROM lake_file_records WHERE in_day_folder
