-- uses: flat_fetches
WITH runs(run) AS (
    VALUES (TIMESTAMP '2026-03-30 18:00:00'), ('2026-03-31 06:00:00'), ('2026-03-31 18:00:00')
), seen AS (
    SELECT * FROM runs JOIN flat_fetches ON fetched_at <= run
    QUALIFY fetch_seq = max(fetch_seq) OVER (PARTITION BY run, channel_name, message_id)
), filed AS (
    SELECT * FROM seen WHERE length(channel_name) <= 100
    QUALIFY row_number() OVER (PARTITION BY run, channel_name ORDER BY message_id DESC) <= 100
)
SELECT * EXCLUDE (raw_data) FROM raw_messages ANTI JOIN filed USING (message_id)
UNION ALL
SELECT f.* EXCLUDE (run, fetch_seq, fetched_at) REPLACE (f.message_date::TIMESTAMP AS message_date),
       coalesce(m.scraped_at, min(run) OVER (PARTITION BY message_id))
FROM filed f LEFT JOIN raw_messages m USING (message_id)
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY run DESC, f.channel_name DESC) = 1
