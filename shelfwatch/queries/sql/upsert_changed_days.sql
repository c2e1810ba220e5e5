-- uses: accepted_records
WITH records AS (
    SELECT * FROM accepted_records
    JOIN (SELECT DISTINCT record_seq, message_date AS written_date FROM lake_records) USING (record_seq)
), early AS (
    SELECT * EXCLUDE (record_seq, landed_at) FROM records WHERE landed_at < TIMESTAMP '2026-03-30'
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY record_seq DESC) = 1
), whole AS (
    SELECT * EXCLUDE (record_seq, landed_at) FROM records
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY record_seq DESC) = 1
), changes(load_no, message_date, is_added) AS (
    SELECT 1, message_date, true FROM early
    UNION ALL SELECT 2, message_date, true FROM (FROM whole EXCEPT FROM early)
    UNION ALL SELECT 2, message_date, false FROM (FROM early EXCEPT FROM whole)
)
SELECT load_no, message_date::DATE AS post_day, count(*) FILTER (is_added) AS rows_added,
       count(*) FILTER (NOT is_added) AS rows_removed
FROM changes GROUP BY ALL
