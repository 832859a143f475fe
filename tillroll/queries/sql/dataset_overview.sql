-- uses: judged_lines
SELECT count(*) AS row_count, 8 AS column_count, min(bought_at) AS first_date, max(bought_at) AS last_date,
    count(DISTINCT customer_id) FILTER (NOT isnan(customer_id)) AS customers,
    count(DISTINCT invoice) AS invoices, count(DISTINCT country) AS countries
FROM judged_lines
WHERE message_id IS NULL
