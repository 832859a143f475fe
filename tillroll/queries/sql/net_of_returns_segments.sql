-- uses: scored_populations, customers
SELECT customer_id, gross.monetary::DOUBLE AS gross_monetary, (gross.monetary - net.monetary)::DOUBLE AS returned,
    greatest(net.monetary, 0)::DOUBLE AS net_monetary, net.monetary_log AS net_monetary_log,
    gross.segment AS gross_segment, net.segment AS net_segment
FROM scored_populations AS net JOIN customers AS gross USING (customer_id)
WHERE variant = 'net'
