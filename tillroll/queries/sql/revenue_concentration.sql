-- uses: measures, ordinal_rank
SELECT top_pct, count(*) AS customers, min(monetary)::DOUBLE AS least_spend, sum(monetary)::DOUBLE AS revenue,
    100 * sum(monetary) / nullif(sum(sum(monetary)) OVER (), 0) AS revenue_pct,
    100 * sum(sum(monetary)) OVER (ORDER BY top_pct) / nullif(sum(sum(monetary)) OVER (), 0) AS cumulative_pct
FROM (
    SELECT monetary, ceil(100 * monetary_rank_desc / count(*) OVER ())::INT AS top_pct
    FROM measures JOIN ordinal_rank USING (customer_id)
)
GROUP BY top_pct
