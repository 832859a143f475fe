-- uses: segment_customers
WITH parsed AS (
    SELECT request_id, typed_id, trim(typed_id, E' \t\r\n') AS number,
        CASE WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(trunc(try_cast(number AS DOUBLE)) AS BIGINT) END AS customer_id
    FROM lookup_requests
)
SELECT request_id,
    CASE WHEN coalesce(typed_id, '') = '' THEN 'empty' WHEN customer_id IS NULL THEN 'invalid'
        WHEN segment IS NULL THEN 'not_found' ELSE 'found' END AS status,
    customer_id, recency, frequency, monetary, r_score, fm_score, segment
FROM parsed LEFT JOIN segment_customers USING (customer_id)
