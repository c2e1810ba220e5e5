-- uses: fct_messages, dim_dates
WITH weeks AS (
    SELECT date_trunc('week', date_full)::DATE AS week_start, content_category, count(*) AS posts,
           avg(views) AS avg_views
    FROM fct_messages JOIN dim_dates USING (date_key) GROUP BY ALL
)
SELECT w.*, coalesce(p.posts, 0) AS previous_posts
FROM weeks w LEFT JOIN weeks p
  ON p.content_category = w.content_category AND p.week_start = w.week_start - 7
