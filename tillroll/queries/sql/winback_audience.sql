-- uses: purchases, customers
SELECT customer_id, segment, recency, monetary::DOUBLE AS monetary,
    coalesce(recommendation, 'No action available.') AS recommended_action, top_stock_code,
    row_number() OVER (ORDER BY customers.monetary DESC, customer_id) AS place
FROM customers
LEFT JOIN segment_catalog USING (segment)
LEFT JOIN (
    SELECT customer_id, stock_code AS top_stock_code
    FROM purchases WHERE stock_code IS NOT NULL GROUP BY customer_id, stock_code
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(total_price) DESC, stock_code) = 1
) USING (customer_id)
WHERE segment IN ('At Risk', 'Can''t Lose')
