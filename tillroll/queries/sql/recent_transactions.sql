-- uses: clean_transactions, customer_lookup
SELECT customer_id,
    row_number() OVER (
        PARTITION BY customer_id ORDER BY invoice_date DESC, invoice, stock_code, description, quantity, price
    )::INT AS place,
    invoice, invoice_date, stock_code, description, quantity, price, total_price
FROM clean_transactions
WHERE customer_id IN (SELECT customer_id FROM customer_lookup WHERE status = 'found')
QUALIFY place <= 10
