SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY views DESC NULLS LAST, message_id)::INT
           AS place,
       message_id, m.channel_name, message_date, views
FROM search_requests r JOIN raw_messages m
  ON translate(message_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE
     '%' || translate(query_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%'
WHERE query_text <> '' AND coalesce(max_results, 20) BETWEEN 1 AND 100
  AND coalesce(r.channel_name, '') IN ('', m.channel_name)
QUALIFY place <= coalesce(max_results, 20)
