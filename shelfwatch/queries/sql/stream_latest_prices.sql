-- uses: text_mentions
SELECT product, channel_name, post_id, posted_at AS quoted_at, price,
       min(price) OVER offer AS lowest_price, max(price) OVER offer AS highest_price
FROM source_posts JOIN text_mentions ON text = post_text
WHERE posted_at IS NOT NULL AND price IS NOT NULL
WINDOW offer AS (PARTITION BY product, channel_name)
QUALIFY row_number() OVER (offer ORDER BY posted_at DESC, fetch_seq DESC) = 1
