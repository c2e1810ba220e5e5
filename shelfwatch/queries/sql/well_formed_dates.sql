-- uses: lake_file_objects
-- Every well-formed date text of the lake and the arriving records, with its time in UTC.
SELECT text, part.day AS written_day,
       try_cast(part.day AS DATE) + coalesce(nullif(part.time, ''), '00:00:00')::TIME
           + to_microseconds(rpad(part.fraction, 6, '0')::INT)
           - to_minutes(coalesce(try_cast(part.sign || '1' AS INT)
               * (try_cast(part.hours AS INT) * 60 + try_cast(part.minutes AS INT)), 0)) AS utc
FROM (
    SELECT text, regexp_extract(
               text,
               '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d+))?'
                   || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
               ['day', 'time', 'fraction', 'sign', 'hours', 'minutes']
           ) AS part
    FROM (
        SELECT message_date AS text FROM lake_records
        UNION SELECT object ->> 'message_date' FROM lake_file_objects
    )
)
WHERE try_cast(part.day AS DATE) >= DATE '0001-01-01'
