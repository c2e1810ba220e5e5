-- uses: fct_messages, dim_channels, dim_dates
SELECT coalesce(trade, 'All') AS channel_type, coalesce(month, 'All') AS post_month,
       coalesce(category, 'All') AS content_category, count(*) AS posts,
       count(DISTINCT channel_key) AS channels, count(*) FILTER (has_media) AS media_posts,
       sum(views)::BIGINT AS total_views, sum(engagement)::BIGINT AS total_engagement
FROM (
    SELECT channel_type AS trade, strftime(date_full, '%Y-%m') AS month,
           content_category AS category, channel_key, has_media, views, total_engagement AS engagement
    FROM fct_messages JOIN dim_channels USING (channel_key) JOIN dim_dates USING (date_key)
)
GROUP BY CUBE (trade, month, category) HAVING count(*) > 0
