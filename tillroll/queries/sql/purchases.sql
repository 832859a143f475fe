-- The clean lines of the history, with exact amounts.
-- uses: all_purchases
SELECT * EXCLUDE (message_id, sent_at) FROM all_purchases WHERE message_id IS NULL
