-- uses: thresholds, measures_with_feed, segment_rules, customers
WITH buyers AS (
    SELECT customer_id, floor(epoch(TIMESTAMP '2025-03-01' - last_purchase) / 86400)::BIGINT AS recency,
        frequency, monetary
    FROM measures_with_feed WHERE messages > 0
), scored AS (
    SELECT * REPLACE (monetary::DOUBLE AS monetary),
        CASE WHEN recency IS NOT NULL
            THEN (SELECT 5 - count(*) FROM thresholds WHERE metric = 'recency' AND threshold < recency)
        END::INT AS r_score,
        (SELECT 1 + count(*) FROM thresholds WHERE metric = 'frequency' AND threshold < frequency)::INT AS f_score,
        (SELECT 1 + count(*) FROM thresholds WHERE metric = 'monetary' AND threshold < monetary)::INT AS m_score
    FROM buyers
), combined AS (
    SELECT *, round_even((f_score + m_score) / 2, 0)::INT AS fm_score FROM scored
)
SELECT combined.*, coalesce(segment_rules.segment, 'Other') AS segment, customers.segment AS previous_segment
FROM combined LEFT JOIN segment_rules USING (r_score, fm_score) LEFT JOIN customers USING (customer_id)
