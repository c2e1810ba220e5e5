-- uses: text_mentions
SELECT product AS keyword, list_place, count(*) AS mentions
FROM raw_messages JOIN text_mentions ON text = message_text
WHERE list_place <= 7 GROUP BY ALL
