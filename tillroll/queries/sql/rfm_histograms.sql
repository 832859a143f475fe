-- uses: measure_values
WITH ranges AS (
    SELECT metric, if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS low,
        max(value) + margin - low AS span
    FROM measure_values GROUP BY metric
), binned AS (
    SELECT metric, customer_id, least(50, (500000 * (value - low))::HUGEINT // (10000 * span)::HUGEINT + 1) AS bin_no
    FROM measure_values JOIN ranges USING (metric)
)
SELECT metric, bins.bin_no::INT AS bin_no, low + (bins.bin_no - 1) * span / 50 AS bin_start,
    low + bins.bin_no * span / 50 AS bin_end, count(customer_id) AS customers
FROM (SELECT *, unnest(generate_series(1, 50)) AS bin_no FROM ranges) AS bins
LEFT JOIN binned USING (metric, bin_no)
GROUP BY ALL
