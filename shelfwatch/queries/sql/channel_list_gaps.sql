-- uses: parse_channel_lists
SELECT handle, count(DISTINCT list_id) AS lists, count(DISTINCT post_id) AS posts,
       count(DISTINCT mentioner) AS mentioned_by,
       CASE WHEN lists + posts = 0 THEN 'only_mentioned' WHEN posts = 0 THEN 'no_posts'
            WHEN lists = 0 THEN 'unlisted' END AS problem
FROM (
    SELECT handle, list_id FROM parse_channel_lists
    UNION ALL BY NAME
    SELECT channel_name AS handle, post_id FROM source_posts
    UNION ALL BY NAME
    SELECT unnest(regexp_extract_all(post_text, '@(\w+)', 1)) AS handle, channel_name AS mentioner
    FROM source_posts
)
GROUP BY handle HAVING problem IS NOT NULL
