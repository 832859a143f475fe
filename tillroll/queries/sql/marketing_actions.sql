-- uses: segment_distribution
SELECT segment AS segment_name, customers AS customer_count,
    coalesce(recommendation, 'No action available.') AS recommended_action, place
FROM segment_distribution LEFT JOIN segment_catalog USING (segment)
