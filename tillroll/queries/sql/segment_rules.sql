-- The segment for each pair of scores.
SELECT r::INT AS r_score, fm::INT AS fm_score,
    CASE least(r, 4)
        WHEN 4 THEN ['Recent Customers', 'Potential Loyalists', 'Loyal Customers', 'Champions']
        WHEN 3 THEN ['About to Sleep', 'Promising', 'Loyal Customers', 'Loyal Customers']
        WHEN 2 THEN ['Hibernating', 'Hibernating', 'Need Attention', 'Need Attention']
        WHEN 1 THEN ['Lost', 'Lost', 'At Risk', 'Can''t Lose']
    END[least(fm, 4)] AS segment
FROM generate_series(1, 5) AS rs(r), LATERAL (SELECT unnest(generate_series(1, 5)) AS fm)
