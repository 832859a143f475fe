-- uses: judged_lines
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, reason
FROM judged_lines
WHERE message_id IS NULL AND reason IS NOT NULL
