-- uses: measure_values, quartiles
SELECT metric, count(value) AS value_count,
    round_even(100 * sum(value) / count(value), 0) / 100 AS mean_value,
    round_even(stddev_samp(100 * value), 0) / 100 AS std_value,
    round_even(100 * min(value), 0) / 100 AS min_value,
    edges[1] AS p25, edges[2] AS p50, edges[3] AS p75,
    round_even(100 * max(value), 0) / 100 AS max_value
FROM (SELECT unnest(['recency', 'frequency', 'monetary']) AS metric)
LEFT JOIN measure_values USING (metric)
LEFT JOIN (
    SELECT metric, list(round_even(100 * edge, 0) / 100 ORDER BY quarter) AS edges FROM quartiles GROUP BY metric
) USING (metric)
GROUP BY metric, edges
