-- uses: clean_transactions
SELECT * REPLACE (
    nullif(invoice, '') AS invoice, nullif(stock_code, '') AS stock_code,
    nullif(description, '') AS description, nullif(country, '') AS country
)
FROM clean_transactions
