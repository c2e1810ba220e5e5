-- uses: well_formed_dates, rejected_records
SELECT date_trunc('hour', landed_at) AS landed_hour, count(*) AS deliveries,
       count(DISTINCT record_seq) AS records,
       count(DISTINCT record_seq) FILTER (record_seq IN (SELECT record_seq FROM rejected_records))
           AS rejected,
       count(DISTINCT record_seq) FILTER (utc IS NULL) AS undated,
       count(DISTINCT record_seq) FILTER (landed_at > utc + INTERVAL 24 HOUR) AS late_records,
       count(DISTINCT record_seq) FILTER (views < 0 OR forwards < 0) AS negative_counts
FROM lake_records LEFT JOIN well_formed_dates ON text = message_date
GROUP BY landed_hour
