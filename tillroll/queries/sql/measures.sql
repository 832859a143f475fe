-- The measures of each customer of the history, with exact spend.
-- uses: purchases
SELECT customer_id, max(invoice_date) AS last_purchase,
    floor(epoch(max(max(invoice_date)) OVER () - max(invoice_date)) / 86400)::BIGINT + 1 AS recency,
    count(DISTINCT invoice) AS frequency, sum(total_price) AS monetary
FROM purchases
GROUP BY customer_id
