SELECT column_name, data_type, total - present AS null_count,
    round_even(10000 * null_count / nullif(total, 0), 0) / 100 AS null_pct, null_count > 0 AS has_nulls
FROM (
    SELECT count(*) AS total,
        unnest(['invoice', 'stock_code', 'description', 'quantity', 'invoice_date', 'price', 'customer_id',
            'country']) AS column_name,
        unnest(['string', 'string', 'string', 'bigint', 'string', 'double', 'double', 'string']) AS data_type,
        unnest([count(invoice), count(stock_code), count(description), count(quantity), count(invoice_date),
            count(*) FILTER (NOT isnan(price)), count(*) FILTER (NOT isnan(customer_id)), count(country)]) AS present
    FROM invoice_lines
)
