-- Scores and segments by rank within each population.
-- uses: populations, segment_rules
WITH ranked AS (
    SELECT *,
        row_number() OVER (population ORDER BY recency NULLS LAST, customer_id) AS r,
        row_number() OVER (population ORDER BY frequency, customer_id) AS f,
        row_number() OVER (population ORDER BY monetary, customer_id) AS m,
        greatest(count(recency) OVER population - 1, 1) AS dated_gaps,
        greatest(count(*) OVER population - 1, 1) AS gaps
    FROM populations
    WINDOW population AS (PARTITION BY variant, part)
), scored AS (
    SELECT variant, part, customer_id, recency, frequency, monetary,
        CASE WHEN recency IS NOT NULL THEN levels + 1 - greatest(1, ceil((r - 1) * levels / dated_gaps)) END::INT
            AS r_score,
        greatest(1, ceil((f - 1) * levels / gaps))::INT AS f_score,
        greatest(1, ceil((m - 1) * levels / gaps))::INT AS m_score,
        r_score::VARCHAR || f_score || m_score AS rfm_score,
        round_even((f_score + m_score) / 2, 0)::INT AS fm_score
    FROM ranked
)
SELECT scored.*, coalesce(segment, 'Other') AS segment,
    CASE WHEN recency >= 0 THEN ln(1 + recency) END AS recency_log,
    ln(1 + frequency) AS frequency_log, ln(1 + greatest(monetary, 0)) AS monetary_log
FROM scored LEFT JOIN segment_rules USING (r_score, fm_score)
