-- uses: thresholds, measures, measures_with_feed
WITH long AS (
    SELECT is_later, customer_id, unnest(['recency', 'frequency', 'monetary']) AS metric,
        unnest([recency, frequency, monetary]) AS value
    FROM (
        SELECT false AS is_later, * FROM measures
        UNION ALL BY NAME SELECT true AS is_later, * FROM measures_with_feed
    )
), bucketed AS (
    SELECT is_later, metric, (1 + count(*) FILTER (threshold < value))::INT AS bucket_no
    FROM long LEFT JOIN thresholds USING (metric)
    WHERE value IS NOT NULL
    GROUP BY is_later, metric, customer_id
), shares AS (
    SELECT metric, bucket_no,
        100 * count_if(NOT is_later) / nullif(sum(count_if(NOT is_later)) OVER whole, 0) AS earlier_pct,
        100 * count_if(is_later) / sum(count_if(is_later)) OVER whole AS later_pct
    FROM bucketed
    GROUP BY metric, bucket_no
    WINDOW whole AS (PARTITION BY metric)
)
SELECT *, sum(abs(later_pct - earlier_pct)) OVER (PARTITION BY metric) / 2 AS moved_pct FROM shares
