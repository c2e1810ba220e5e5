SELECT list_id, item_index, channel_name,
       CASE WHEN channel_name LIKE '@%' THEN channel_name[2:] ELSE channel_name END AS handle
FROM (
    SELECT list_id, item_index,
           regexp_replace(item, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g') AS bare,
           CASE WHEN contains(bare, 't.example/') THEN regexp_extract(bare, 't\.example/([^/]+)', 1)
                ELSE bare END AS channel_name
    FROM (
        SELECT list_id, unnest(string_split(channels, ',')) AS item,
               (generate_subscripts(string_split(channels, ','), 1) - 1)::INT AS item_index
        FROM channel_lists
    )
)
WHERE channel_name <> ''
