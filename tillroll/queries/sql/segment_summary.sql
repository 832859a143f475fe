-- uses: segment_enrich, measures
SELECT segment, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary,
    count(*) AS customers, 100 * count(*) / sum(count(*)) OVER () AS pct, recommendation
FROM segment_enrich JOIN measures USING (customer_id)
GROUP BY segment, recommendation
