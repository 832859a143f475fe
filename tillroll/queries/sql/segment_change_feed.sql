-- uses: scored_populations, customers
SELECT customer_id, later.recency, later.frequency, later.monetary::DOUBLE AS monetary,
    earlier.segment AS old_segment, later.segment AS new_segment,
    if(old_segment IS NULL, 'inserted', 'updated') AS change_type
FROM scored_populations AS later LEFT JOIN customers AS earlier USING (customer_id)
WHERE variant = 'with feed' AND old_segment IS DISTINCT FROM new_segment
