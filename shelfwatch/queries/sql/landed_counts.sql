-- uses: write_lake
SELECT lake_day, channel_name, count(*) AS messages, max(message_id) AS last_id
FROM write_lake GROUP BY ALL
