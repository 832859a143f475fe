-- uses: measure_values, quartiles
SELECT customer_id,
    (1 + sum((edge < value)::INT) FILTER (metric = 'recency'))::INT AS recency_bucket,
    (1 + sum((edge < value)::INT) FILTER (metric = 'frequency'))::INT AS frequency_bucket,
    (1 + sum((edge < value)::INT) FILTER (metric = 'monetary'))::INT AS monetary_bucket
FROM measure_values JOIN quartiles USING (metric)
GROUP BY customer_id
