-- uses: all_purchases, customers
WITH enrolments AS (
    SELECT campaign, try_cast(trunc(customer_id) AS BIGINT) AS buyer, arm, enrolled_at
    FROM campaign_contacts
    WHERE arm IN ('treatment', 'control') AND buyer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign, buyer ORDER BY enrolled_at, contact_id) = 1
), outcomes AS (
    SELECT campaign, buyer, arm, sign(count(total_price)) AS bought, coalesce(sum(total_price), 0) AS spend
    FROM enrolments
    LEFT JOIN all_purchases ON customer_id = buyer AND message_id IS NOT NULL
        AND invoice_date >= enrolled_at AND invoice_date < enrolled_at + INTERVAL 30 DAY
    GROUP BY ALL
)
SELECT campaign, coalesce(segment, 'Unscored') AS segment,
    count(*) FILTER (arm = 'treatment') AS treatment_size, count(*) FILTER (arm = 'control') AS control_size,
    avg(bought) FILTER (arm = 'treatment') AS treatment_rate, avg(bought) FILTER (arm = 'control') AS control_rate,
    avg(spend) FILTER (arm = 'treatment') AS treatment_spend, avg(spend) FILTER (arm = 'control') AS control_spend,
    treatment_rate - control_rate AS rate_lift, treatment_spend - control_spend AS spend_lift
FROM outcomes LEFT JOIN customers ON customer_id = buyer
GROUP BY campaign, segment
