-- uses: lake_file_records
SELECT message_id, channel_name, message_date, message_text, coalesce(has_media, false) AS has_media,
       image_path, views, forwards, replies, scraped_at
FROM (
    SELECT * FROM raw_messages
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2026-04-01' AS scraped_at FROM lake_file_records
    WHERE message_id IS NOT NULL AND channel_name IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY message_id ORDER BY file_path DESC NULLS LAST, record_index DESC
) = 1
