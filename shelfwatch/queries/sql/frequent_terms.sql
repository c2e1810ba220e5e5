SELECT term, count(DISTINCT message_id) AS messages
FROM (
    SELECT message_id, unnest(regexp_extract_all(
               translate(message_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '\pL+'
           )) AS term
    FROM raw_messages
)
WHERE length(term) >= 4
GROUP BY term HAVING 100 * messages >= (SELECT count(*) FROM raw_messages WHERE message_text <> '')
