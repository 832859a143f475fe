-- uses: purchases, customers
SELECT *, revenue / orders AS avg_order_value,
    100 * revenue / nullif(sum(revenue) OVER (PARTITION BY month_start), 0) AS revenue_pct
FROM (
    SELECT date_trunc('month', invoice_date)::DATE AS month_start, segment, count(DISTINCT customer_id) AS customers,
        count(DISTINCT invoice) AS orders, sum(total_price)::DOUBLE AS revenue
    FROM purchases JOIN customers USING (customer_id)
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
)
