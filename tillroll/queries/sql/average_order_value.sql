-- uses: purchases, measures
SELECT count(*) AS order_count, avg(total) AS avg_order_value,
    (SELECT coalesce(sum(frequency), 0)::BIGINT FROM measures) AS customer_order_count,
    (SELECT sum(monetary) / sum(frequency) FROM measures) AS fallback_order_value
FROM (SELECT sum(total_price) AS total FROM purchases GROUP BY invoice)
