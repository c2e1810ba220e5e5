-- uses: channel_daily_activity, channel_activity_summary
SELECT post_day, coalesce(messages, 0) AS messages, avg_views, s.* EXCLUDE (channel_name)
FROM channel_activity_summary s LEFT JOIN channel_daily_activity ON true
