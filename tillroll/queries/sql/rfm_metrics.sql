-- uses: measures
SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary FROM measures
