WITH $message_senders
SELECT
    device_id,
    count(*) AS n_messages,
    count(*) FILTER (ahead_s > 120) AS n_ahead,
    count(*) FILTER (ahead_s < -365 * 86400) AS n_reset,
    max(ahead_s) FILTER (ahead_s > 120) AS most_ahead_s,
    max(appended_at) FILTER (ahead_s NOT BETWEEN -365 * 86400 AND 120) AS last_fault_at
FROM (SELECT *, (epoch_us(event_time) - epoch_us(appended_at)) / 1e6 AS ahead_s FROM message_senders)
WHERE event_time IS NOT NULL
GROUP BY device_id
HAVING n_ahead + n_reset > 0
