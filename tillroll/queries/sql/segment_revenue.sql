-- uses: customers
SELECT segment, sum(monetary)::DOUBLE AS revenue,
    100 * sum(monetary) / nullif(sum(sum(monetary)) OVER (), 0) AS revenue_pct
FROM customers
GROUP BY segment
