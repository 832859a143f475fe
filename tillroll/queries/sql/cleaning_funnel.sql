-- uses: judged_lines
SELECT step_no, step_name,
    ((SELECT count(*) FROM invoice_lines) - sum(count(dropped.reason)) OVER (ORDER BY step_no))::BIGINT AS rows_left,
    count(dropped.reason) AS rows_dropped
FROM (VALUES (0, 'start', NULL), (1, 'parse_dates', NULL), (2, 'drop_anonymous', 'anonymous'),
    (3, 'cast_customer_id', NULL), (4, 'drop_cancellations', 'cancelled'), (5, 'keep_positive', 'not_positive'),
    (6, 'add_line_total', NULL)) AS steps(step_no, step_name, reason)
LEFT JOIN judged_lines AS dropped ON dropped.reason = steps.reason AND message_id IS NULL
GROUP BY step_no, step_name
