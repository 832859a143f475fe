-- uses: purchases, customers
SELECT segment,
    row_number() OVER (
        PARTITION BY segment ORDER BY count(DISTINCT customer_id) DESC, sum(total_price) DESC, stock_code
    )::INT AS place,
    stock_code, count(DISTINCT customer_id) AS buyers, sum(quantity)::BIGINT AS units,
    sum(total_price)::DOUBLE AS revenue
FROM purchases JOIN customers USING (customer_id)
WHERE stock_code IS NOT NULL
GROUP BY segment, stock_code
QUALIFY place <= 10
