-- uses: scored_populations
SELECT customer_id, segment, min(part)::DATE AS valid_from,
    lead(min(part)) OVER (PARTITION BY customer_id ORDER BY min(part))::DATE AS valid_to, count(*)::INT AS snapshots
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY part)
        - row_number() OVER (PARTITION BY customer_id, segment ORDER BY part) AS spell
    FROM scored_populations WHERE variant = 'monthly'
)
GROUP BY customer_id, segment, spell
