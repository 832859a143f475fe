-- The interpolated quartiles of each measure.
-- uses: measure_values
SELECT low.metric, quarter,
    (low.value * 4 + (coalesce(high.value, low.value) - low.value) * (quarter * (low.n - 1) % 4)) * 0.25 AS edge
FROM (SELECT *, unnest([1, 2, 3]) AS quarter FROM measure_values) AS low
LEFT JOIN measure_values AS high ON high.metric = low.metric AND high.position = low.position + 1
WHERE low.position = quarter * (low.n - 1) // 4
