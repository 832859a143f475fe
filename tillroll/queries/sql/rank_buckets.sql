-- uses: rfm_metrics, ordinal_rank
SELECT customer_id, monetary,
    greatest(1, ceil((monetary_rank_desc - 1) * 4 / greatest(count(*) OVER () - 1, 1)))::INT AS bucket_no,
    ['platinum', 'gold', 'silver', 'bronze'][bucket_no] AS tier
FROM rfm_metrics JOIN ordinal_rank USING (customer_id)
