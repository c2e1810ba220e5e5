-- uses: dim_channels, dim_dates, fct_messages
WITH cells AS (
    SELECT 'stage_messages' AS model, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stage_messages)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_channels', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_channels)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_dates', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_dates)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fct_messages', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fct_messages)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fct_messages', 'message_date', message_date::VARCHAR FROM stage_messages
),
checks AS (
    SELECT model, unnest(string_split(names, ' ')) AS column_name, rule
    FROM (VALUES
        ('stage_messages', 'not_null',
         'message_id channel_name message_date has_media views forwards replies'),
        ('stage_messages', 'unique', 'message_id'),
        ('dim_channels', 'not_null', 'channel_key channel_name total_posts'),
        ('dim_channels', 'unique', 'channel_key channel_name'),
        ('dim_channels', 'accepted_values', 'channel_type'),
        ('dim_dates', 'not_null', 'date_key date_full'),
        ('dim_dates', 'unique', 'date_key date_full'),
        ('fct_messages', 'not_null', 'message_key message_id views forwards has_media'),
        ('fct_messages', 'unique', 'message_key'),
        ('fct_messages', 'relationship', 'channel_key date_key'),
        ('fct_messages', 'min_zero', 'views forwards'),
        ('fct_messages', 'positive_views', 'views'),
        ('fct_messages', 'no_future', 'message_date')
    ) AS listed(model, rule, names)
)
SELECT model, column_name, rule,
       coalesce(sum(CASE rule WHEN 'unique' THEN 1 ELSE occurrences END) FILTER (CASE rule
           WHEN 'not_null' THEN cell IS NULL
           WHEN 'unique' THEN cell IS NOT NULL AND occurrences > 1
           WHEN 'accepted_values' THEN cell NOT IN ('Medical', 'Cosmetics', 'Pharmaceutical', 'Other')
           WHEN 'relationship' THEN cell NOT IN (
               SELECT channel_key FROM dim_channels UNION SELECT date_key FROM dim_dates)
           WHEN 'no_future' THEN try_cast(cell AS TIMESTAMP) > TIMESTAMP '2026-04-01'
           ELSE try_cast(cell AS INT) < 0 END), 0)::BIGINT AS failures,
       CASE failures WHEN 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks
LEFT JOIN (SELECT *, count(*) AS occurrences FROM cells GROUP BY ALL) USING (model, column_name)
GROUP BY model, column_name, rule
