SELECT row_number() OVER (ORDER BY count(*) DESC, country)::INT AS place, country, count(*) AS line_count
FROM invoice_lines
WHERE country IS NOT NULL
GROUP BY country
QUALIFY place <= 10
