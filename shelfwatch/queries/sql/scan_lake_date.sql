-- uses: scan_lake_records
SELECT * FROM scan_lake_records WHERE starts_with(file_path, '2026-03-30/')
