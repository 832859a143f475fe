-- uses: measures
WITH logs AS (
    SELECT customer_id, ln(1 + recency) AS r, ln(1 + frequency) AS f, ln(1 + monetary) AS m
    FROM measures WHERE recency IS NOT NULL
)
SELECT customer_id,
    coalesce((r - avg(r) OVER ()) / nullif(stddev_pop(r) OVER (), 0), 0) AS recency_z,
    coalesce((f - avg(f) OVER ()) / nullif(stddev_pop(f) OVER (), 0), 0) AS frequency_z,
    coalesce((m - avg(m) OVER ()) / nullif(stddev_pop(m) OVER (), 0), 0) AS monetary_z
FROM logs
