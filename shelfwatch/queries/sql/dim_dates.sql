-- uses: stage_messages
SELECT md5(strftime(d, '%Y-%m-%d')) AS date_key, d AS date_full, epoch(d)::BIGINT AS date_epoch,
       dayofyear(d)::INT AS day_of_year, dayofweek(d)::INT AS day_of_week,
       rpad(dayname(d), 9, ' ') AS day_name, weekofyear(d)::INT AS week_of_year,
       month(d)::INT AS month_number, rpad(monthname(d), 9, ' ') AS month_name,
       quarter(d)::INT AS quarter, year(d)::INT AS year, isodow(d) > 5 AS is_weekend,
       date_trunc('month', d)::DATE AS first_day_of_month, last_day(d) AS last_day_of_month,
       CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM (
    SELECT unnest(generate_series(
               min(message_date)::DATE, max(message_date)::DATE, INTERVAL 1 DAY
           ))::DATE AS d
    FROM stage_messages
)
