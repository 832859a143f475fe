-- uses: judged_lines
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (reason = 'anonymous') AS anonymous,
    count(DISTINCT message_id) FILTER (reason = 'cancelled') AS cancelled,
    count(DISTINCT message_id) FILTER (reason = 'not_positive') AS not_positive,
    count(DISTINCT message_id) FILTER (reason IS NULL) AS kept,
    count(DISTINCT message_id) FILTER (reason IS NULL AND bought_at IS NULL) AS undated,
    count(DISTINCT message_id) FILTER (reason IS NULL AND sent_at > bought_at + INTERVAL 24 HOUR) AS late
FROM judged_lines
WHERE message_id IS NOT NULL
GROUP BY hour_start
