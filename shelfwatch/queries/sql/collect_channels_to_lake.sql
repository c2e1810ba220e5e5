-- uses: write_lake, collected_records
SELECT * FROM write_lake
UNION ALL
SELECT * FROM collected_records ANTI JOIN write_lake USING (lake_day, channel_name, message_id)
