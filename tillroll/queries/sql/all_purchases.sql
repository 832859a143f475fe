-- The clean lines of the history, which have no message id, and of the feed, once per message.
-- uses: judged_lines
SELECT message_id, sent_at, coalesce(invoice, 'nan') AS invoice, stock_code, description, quantity,
    bought_at AS invoice_date, exact_price AS price, buyer AS customer_id, country,
    quantity * exact_price AS total_price
FROM judged_lines
WHERE reason IS NULL
QUALIFY message_id IS NULL OR row_number() OVER (PARTITION BY message_id) = 1
