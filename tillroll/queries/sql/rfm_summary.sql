-- uses: segment_customers
SELECT count(*) AS customers, count(DISTINCT segment) AS segments,
    avg(recency) AS recency_mean, median(recency) AS recency_median,
    avg(frequency) AS frequency_mean, median(frequency) AS frequency_median,
    avg(monetary) AS monetary_mean, median(monetary) AS monetary_median
FROM segment_customers
