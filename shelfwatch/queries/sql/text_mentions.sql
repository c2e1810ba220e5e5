-- uses: product_list
-- Each distinct text of a message or post with every product it mentions, its price and stock state.
SELECT text, product, list_place,
       try_cast(replace(regexp_extract(
           folded, '([0-9]+(,[0-9]{3})*(\.[0-9]+)?) *(birr|etb)', 1
       ), ',', '') AS DOUBLE) AS price,
       CASE WHEN regexp_matches(folded, 'out of stock|sold out|not available|unavailable') THEN 'out'
            WHEN regexp_matches(folded, 'in stock|available') THEN 'in' END AS state
FROM (
    SELECT text, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (SELECT message_text AS text FROM raw_messages UNION SELECT post_text FROM source_posts)
) JOIN product_list ON contains(folded, lower(product))
