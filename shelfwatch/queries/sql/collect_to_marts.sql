-- uses: collected_records, image_results
SELECT channel_name, count(*) AS landed, count(*) FILTER (is_loaded) AS loaded,
       count(*) FILTER (is_fact) AS facts,
       coalesce(sum(list_sum([views, forwards, replies])) FILTER (is_fact), 0)::BIGINT
           AS total_engagement,
       coalesce(sum(images) FILTER (is_fact), 0)::BIGINT AS images
FROM (
    SELECT *, length(channel_name) <= 100 AND row_number() OVER (
               PARTITION BY message_id, length(channel_name) <= 100
               ORDER BY lake_day DESC, channel_name DESC
           ) = 1 AS is_loaded,
           is_loaded AND message_date IS NOT NULL AS is_fact
    FROM collected_records
)
LEFT JOIN (SELECT message_id, count(*) AS images FROM image_results GROUP BY ALL) USING (message_id)
GROUP BY channel_name
