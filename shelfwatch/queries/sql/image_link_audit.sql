SELECT image_path,
       CASE WHEN count(content) = 0 THEN 'missing_file'
            WHEN count(message_id) = 0 THEN 'unlinked_file'
            WHEN max(octet_length(content)) = 0 THEN 'empty_file' END AS problem,
       count(message_id) AS messages, max(octet_length(content)) AS size_bytes
FROM raw_messages FULL JOIN image_files USING (image_path)
WHERE image_path IS NOT NULL
GROUP BY image_path HAVING problem IS NOT NULL
