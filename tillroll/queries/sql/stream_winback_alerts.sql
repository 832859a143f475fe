-- uses: stream_clean_lines, customers, measures
SELECT customer_id, segment, last_purchase, message_id, invoice, invoice_date AS returned_at,
    floor(epoch(invoice_date - last_purchase) / 86400)::BIGINT AS days_away
FROM stream_clean_lines JOIN customers USING (customer_id) JOIN measures USING (customer_id)
WHERE segment IN ('At Risk', 'Can''t Lose', 'Hibernating', 'Lost') AND invoice_date > last_purchase
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date, message_id) = 1
