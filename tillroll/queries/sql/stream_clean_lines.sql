-- uses: all_purchases
SELECT * REPLACE (price::DOUBLE AS price, total_price::DOUBLE AS total_price)
FROM all_purchases
WHERE message_id IS NOT NULL
