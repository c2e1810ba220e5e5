SELECT message_id, count(*) AS occurrences, count(DISTINCT record_seq) AS versions,
       count(DISTINCT trim(channel_name, ' ')) AS channels,
       CASE WHEN channels > 1 THEN 'clash' WHEN versions > 1 THEN 'versions'
            ELSE 'redelivery' END AS kind
FROM lake_records WHERE message_id IS NOT NULL
GROUP BY message_id HAVING count(*) > 1
