-- uses: value_buckets, measure_values
SELECT r_quartile, count(*) FILTER (fm = 1) AS fm_1, count(*) FILTER (fm = 2) AS fm_2,
    count(*) FILTER (fm = 3) AS fm_3, count(*) FILTER (fm = 4) AS fm_4
FROM (
    SELECT 5 - recency_bucket AS r_quartile,
        floor((greatest(1, ceil(position * 4 / greatest(n - 1, 1))) + monetary_bucket) / 2) AS fm
    FROM value_buckets JOIN measure_values USING (customer_id)
    WHERE metric = 'frequency' AND recency_bucket IS NOT NULL
)
GROUP BY r_quartile
