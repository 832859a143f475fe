-- uses: scored_populations
SELECT (part::DATE - INTERVAL 1 MONTH)::DATE AS month_start, segment, count(*) AS customers,
    avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, sum(monetary)::DOUBLE AS total_monetary
FROM scored_populations
WHERE variant = 'monthly'
GROUP BY part, segment
