-- uses: customers
SELECT r_score, count(*) FILTER (fm_score = 1) AS fm_1, count(*) FILTER (fm_score = 2) AS fm_2,
    count(*) FILTER (fm_score = 3) AS fm_3, count(*) FILTER (fm_score = 4) AS fm_4,
    count(*) FILTER (fm_score = 5) AS fm_5
FROM customers
WHERE r_score IS NOT NULL
GROUP BY r_score
