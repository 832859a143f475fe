-- The greatest value of each measure in each of the first four score buckets of the history.
-- uses: measure_values
SELECT metric, max(value) AS threshold
FROM (SELECT *, unnest([1, 2, 3, 4]) AS bucket FROM measure_values)
WHERE ceil(position * 5 / greatest(n - 1, 1)) <= bucket
GROUP BY metric, bucket
