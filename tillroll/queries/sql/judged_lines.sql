-- Every line of the history and every delivery of the feed, with its clean values and the reason to drop it.
SELECT *,
    CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND invoice_date >= '0001'
        THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS bought_at,
    try_cast(price::VARCHAR AS DECIMAL(18, 4)) AS exact_price,
    try_cast(trunc(customer_id) AS BIGINT) AS buyer,
    CASE WHEN buyer IS NULL THEN 'anonymous'
        WHEN starts_with(invoice, 'C') THEN 'cancelled'
        WHEN (quantity > 0 AND price > 0 AND isfinite(price) AND exact_price IS NOT NULL) IS NOT TRUE
            THEN 'not_positive' END AS reason
FROM (SELECT * FROM invoice_lines UNION ALL BY NAME SELECT * FROM line_feed)
