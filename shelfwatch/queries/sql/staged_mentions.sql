-- uses: stage_messages, text_mentions
SELECT * FROM stage_messages JOIN text_mentions ON text = message_text
