WITH $message_bodies
SELECT
    topic,
    partition_no,
    offset_no,
    event_time,
    max(event_time) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS newest_before,
    (epoch_us(newest_before) - epoch_us(event_time)) / 1e6 AS behind_s
FROM message_bodies
QUALIFY behind_s > 120
