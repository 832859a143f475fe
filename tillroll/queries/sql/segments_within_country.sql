-- uses: scored_populations, customers
SELECT customer_id, part AS country, here.r_score, here.f_score, here.m_score,
    here.segment AS local_segment, customers.segment AS global_segment
FROM scored_populations AS here JOIN customers USING (customer_id)
WHERE variant = 'country'
