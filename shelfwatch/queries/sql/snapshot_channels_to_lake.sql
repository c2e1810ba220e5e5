-- uses: flat_fetches
SELECT * EXCLUDE (fetch_seq, fetched_at) FROM (
    SELECT * FROM (
        SELECT '2026-03-30' AS lake_day, * FROM flat_fetches WHERE fetched_at <= '2026-03-30 18:00:00'
        UNION ALL
        SELECT '2026-03-31', * FROM flat_fetches WHERE fetched_at <= '2026-03-31 18:00:00'
    )
    QUALIFY fetch_seq = max(fetch_seq) OVER (PARTITION BY lake_day, channel_name, message_id)
)
QUALIFY row_number() OVER (PARTITION BY lake_day, channel_name ORDER BY message_id DESC) <= 100
