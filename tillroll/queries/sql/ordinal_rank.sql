-- uses: measures
SELECT customer_id,
    row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank_asc,
    row_number() OVER (ORDER BY frequency DESC, customer_id) AS frequency_rank_desc,
    row_number() OVER (ORDER BY monetary, customer_id) AS monetary_rank_asc,
    row_number() OVER (ORDER BY monetary DESC, customer_id) AS monetary_rank_desc
FROM measures
