-- The measures of each customer over history and feed together.
-- uses: all_purchases
SELECT customer_id, max(invoice_date) AS last_purchase,
    floor(epoch(max(max(invoice_date)) OVER () - max(invoice_date)) / 86400)::BIGINT + 1 AS recency,
    count(DISTINCT invoice) AS frequency, sum(total_price) AS monetary,
    count(*) AS line_count, count(message_id) AS messages
FROM all_purchases
GROUP BY customer_id
