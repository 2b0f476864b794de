WITH $message_senders
SELECT topic, device_id, count(*) AS est_messages, (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_total
FROM message_senders
GROUP BY topic, device_id
QUALIFY est_messages * 100 >= topic_total
