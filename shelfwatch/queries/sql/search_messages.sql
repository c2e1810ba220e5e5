-- uses: text_mentions
SELECT *, count(*) OVER ()::INT AS total_results
FROM (
    SELECT message_id, row_number() OVER (ORDER BY views DESC NULLS LAST, message_id)::INT AS place,
           channel_name, message_date, message_text, views
    FROM raw_messages JOIN text_mentions ON text = message_text
    WHERE product = 'Paracetamol' QUALIFY place <= 20
)
