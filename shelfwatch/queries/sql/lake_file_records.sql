-- uses: lake_file_objects, well_formed_dates
-- The typed records of the JSON array files at any depth.
SELECT file_path, record_index,
       CASE WHEN regexp_full_match(object ->> 'message_id', '[+-]?\d+')
            THEN try_cast(object ->> 'message_id' AS BIGINT) END AS message_id,
       CASE WHEN json_type(object, 'channel_name') = 'VARCHAR'
            THEN object ->> 'channel_name' END AS channel_name,
       utc AS message_date,
       CASE WHEN NOT json_exists(object, 'message_text') THEN ''
            WHEN json_type(object, 'message_text') = 'VARCHAR'
            THEN object ->> 'message_text' END AS message_text,
       CASE WHEN NOT json_exists(object, 'has_media') THEN false
            WHEN json_type(object, 'has_media') = 'BOOLEAN'
            THEN (object ->> 'has_media') = 'true' END AS has_media,
       CASE WHEN json_type(object, 'image_path') = 'VARCHAR'
            THEN object ->> 'image_path' END AS image_path,
       counters[1] AS views, counters[2] AS forwards, counters[3] AS replies,
       object::VARCHAR AS raw_data, modified_at, in_day_folder
FROM (
    SELECT *, list_transform(['views', 'forwards', 'replies'], lambda name:
               CASE WHEN NOT json_exists(object, name) THEN 0
                    WHEN regexp_full_match(json_extract_string(object, name), '[+-]?\d+')
                    THEN try_cast(json_extract_string(object, name) AS INT) END) AS counters,
           object ->> 'message_date' AS text
    FROM lake_file_objects
) LEFT JOIN well_formed_dates USING (text)
