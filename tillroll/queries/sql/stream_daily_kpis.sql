-- uses: all_purchases
SELECT invoice_date::DATE AS invoice_day, count(*) AS line_count, count(DISTINCT customer_id) AS customers,
    count(DISTINCT invoice) AS orders, count(DISTINCT country) AS countries, sum(total_price)::DOUBLE AS revenue,
    revenue / orders AS avg_order_value
FROM all_purchases
WHERE message_id IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY invoice_day
