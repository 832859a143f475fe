-- uses: purchases
SELECT * REPLACE (price::DOUBLE AS price, total_price::DOUBLE AS total_price) FROM purchases
