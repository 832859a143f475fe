-- uses: customers
SELECT segment, count(*) AS customers, round_even(1000 * count(*) / (SELECT count(*) FROM customers), 0) / 10 AS pct,
    row_number() OVER (ORDER BY count(*) DESC, segment)::INT AS place
FROM customers
GROUP BY segment
