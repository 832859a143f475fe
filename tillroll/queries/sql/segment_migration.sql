-- uses: scored_populations
SELECT from_segment, to_segment, count(*) AS customers,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS pct_of_from
FROM (
    SELECT coalesce(max(segment) FILTER (part = '2024-07-01'), 'New') AS from_segment,
        max(segment) FILTER (part = '2025-01-01') AS to_segment
    FROM scored_populations WHERE variant = 'migration' GROUP BY customer_id
)
GROUP BY from_segment, to_segment
