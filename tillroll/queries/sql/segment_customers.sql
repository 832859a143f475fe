-- uses: customers
SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM customers
