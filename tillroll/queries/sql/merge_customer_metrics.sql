-- uses: measures_with_feed
SELECT customer_id, last_purchase, frequency, monetary::DOUBLE AS monetary, line_count,
    CASE messages WHEN 0 THEN 'unchanged' WHEN line_count THEN 'inserted' ELSE 'updated' END AS change_type
FROM measures_with_feed
