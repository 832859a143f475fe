-- uses: segment_customers
WITH long AS (
    SELECT segment, unnest(['recency', 'frequency', 'monetary']) AS metric,
        unnest([recency, frequency, monetary]) AS value
    FROM segment_customers
), overall AS (
    SELECT metric, avg(value) AS mean, stddev_samp(value) AS deviation FROM long GROUP BY metric
)
SELECT segment, metric, avg(if(deviation > 0, (value - mean) / deviation, 0 * value)) AS mean_z
FROM long JOIN overall USING (metric)
GROUP BY segment, metric
