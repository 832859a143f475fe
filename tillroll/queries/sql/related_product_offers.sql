-- uses: purchases, customers
WITH items AS (
    SELECT DISTINCT customer_id, invoice, stock_code FROM purchases WHERE stock_code IS NOT NULL
),
sizes AS (
    SELECT stock_code, count(*) AS baskets FROM items GROUP BY stock_code
),
pairs AS (
    SELECT one.stock_code AS because_of, other.stock_code, count(*) AS shared
    FROM items one JOIN items other USING (customer_id, invoice)
    WHERE one.stock_code <> other.stock_code
    GROUP BY ALL
),
related AS (
    SELECT because_of, pairs.stock_code, shared / (one.baskets + other.baskets - shared) AS similarity
    FROM pairs JOIN sizes one ON one.stock_code = because_of JOIN sizes other ON other.stock_code = pairs.stock_code
    QUALIFY row_number() OVER (PARTITION BY because_of ORDER BY similarity DESC, pairs.stock_code) <= 10
),
candidates AS (
    SELECT customer_id, related.*
    FROM items JOIN related ON items.stock_code = because_of
    QUALIFY row_number() OVER (PARTITION BY customer_id, related.stock_code ORDER BY similarity DESC, because_of) = 1
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY similarity DESC, stock_code)::INT AS place,
    segment, stock_code, because_of, similarity
FROM candidates ANTI JOIN items USING (customer_id, stock_code) JOIN customers USING (customer_id)
QUALIFY place <= 3
