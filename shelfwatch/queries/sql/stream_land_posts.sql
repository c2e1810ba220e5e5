-- uses: flat_fetches
SELECT coalesce(message_date[:10], 'unknown') AS lake_day, * EXCLUDE (fetch_seq, fetched_at)
FROM flat_fetches WHERE message_id <> 0 AND channel_name <> ''
QUALIFY fetch_seq = min(fetch_seq) OVER (PARTITION BY lake_day, channel_name, message_id)
