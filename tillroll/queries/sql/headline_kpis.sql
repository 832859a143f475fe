-- uses: purchases
SELECT count(DISTINCT customer_id) AS customers, coalesce(sum(total_price), 0)::DOUBLE AS revenue,
    sum(total_price) / count(DISTINCT invoice) AS avg_order_value, count(DISTINCT country) AS countries,
    strftime(min(invoice_date), '%b %Y') AS first_month, strftime(max(invoice_date), '%b %Y') AS last_month
FROM purchases
