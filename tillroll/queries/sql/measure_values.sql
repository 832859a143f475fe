-- One row per customer and measure that has a value, with its zero-based position among n.
-- uses: measures
SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value, customer_id) - 1 AS position,
    count(*) OVER (PARTITION BY metric) AS n
FROM (
    SELECT customer_id, unnest(['recency', 'frequency', 'monetary']) AS metric,
        unnest([recency, frequency, monetary]) AS value
    FROM measures
)
WHERE value IS NOT NULL
