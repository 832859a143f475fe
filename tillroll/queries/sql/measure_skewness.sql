-- uses: measure_values
SELECT metric,
    avg(x ** 3) / nullif(avg(x ** 2), 0) ** 1.5 AS skewness,
    avg(y ** 3) / nullif(avg(y ** 2), 0) ** 1.5 AS log_skewness,
    avg(x ** 4) / nullif(avg(x ** 2), 0) ** 2 - 3 AS excess_kurtosis,
    avg(y ** 4) / nullif(avg(y ** 2), 0) ** 2 - 3 AS log_excess_kurtosis
FROM (
    SELECT metric, max(value) OVER whole > min(value) OVER whole AS varies,
        if(varies, value - avg(value) OVER whole, 0) AS x,
        if(varies, ln(1 + value) - avg(ln(1 + value)) OVER whole, 0) AS y
    FROM measure_values
    WINDOW whole AS (PARTITION BY metric)
)
GROUP BY metric
