-- uses: customers
SELECT customer_id, segment, description, coalesce(recommendation, 'No recommendation') AS recommendation,
    coalesce(color, '#6C63FF') AS color, coalesce(icon, '👤') AS icon
FROM customers LEFT JOIN segment_catalog USING (segment)
