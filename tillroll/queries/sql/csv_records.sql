-- The good records of the CSV exports, typed.
WITH split AS (
    SELECT origin, file_name,
        [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM export_records
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){8}')
)
SELECT origin, file_name, fields[1] AS invoice, fields[2] AS stock_code, fields[3] AS description,
    try_cast(fields[4] AS BIGINT) AS quantity, fields[5] AS invoice_date,
    try_cast(nullif(fields[6], 'NaN') AS DOUBLE) AS price,
    try_cast(nullif(fields[7], 'NaN') AS DOUBLE) AS customer_id, fields[8] AS country
FROM split
WHERE regexp_full_match(coalesce(fields[4], '0'), '-?\d{1,18}')
    AND regexp_full_match(coalesce(fields[6], '0'), '-?\d{1,18}(\.\d+)?|NaN')
    AND regexp_full_match(coalesce(fields[7], '0'), '-?\d{1,18}(\.\d+)?|NaN')
