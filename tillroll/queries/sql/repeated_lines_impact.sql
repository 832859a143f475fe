-- uses: purchases, scored_populations, customers
SELECT customer_id, extra_lines, usual.monetary::DOUBLE AS monetary, once.monetary::DOUBLE AS monetary_once,
    usual.segment, once.segment AS segment_once
FROM scored_populations AS once
JOIN customers AS usual USING (customer_id)
JOIN (
    SELECT customer_id, count(*) - count(DISTINCT purchases) AS extra_lines FROM purchases GROUP BY customer_id
) USING (customer_id)
WHERE variant = 'once' AND (extra_lines > 0 OR usual.segment != once.segment)
