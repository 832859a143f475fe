-- uses: customers
SELECT customer_id, r_score, f_score, m_score, rfm_score, fm_score FROM customers
