-- uses: purchases
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(invoice_date))::DATE AS cohort_start
    FROM purchases GROUP BY customer_id
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_start) AS cohort_size FROM cohorts
)
SELECT cohort_start, date_trunc('month', invoice_date)::DATE AS month_start,
    count(DISTINCT customer_id) AS buyers, sum(total_price)::DOUBLE AS revenue,
    100 * buyers / cohort_size AS retention_pct
FROM purchases JOIN sized USING (customer_id)
WHERE invoice_date IS NOT NULL
GROUP BY cohort_start, month_start, cohort_size
