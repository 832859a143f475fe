-- uses: purchases
SELECT raw_rows, clean_rows, raw_rows - clean_rows AS rows_removed,
    round_even(10000 * rows_removed / nullif(raw_rows, 0), 0) / 100 AS removal_pct,
    customers, invoices, countries, first_date, last_date,
    round_even(100 * revenue, 0) / 100 AS total_revenue,
    round_even(100 * revenue / nullif(invoices, 0), 0) / 100 AS avg_order_value
FROM (
    SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows, count(*) AS clean_rows,
        count(DISTINCT customer_id) AS customers, count(DISTINCT invoice) AS invoices,
        count(DISTINCT country) AS countries, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
        coalesce(sum(total_price), 0) AS revenue
    FROM purchases
)
