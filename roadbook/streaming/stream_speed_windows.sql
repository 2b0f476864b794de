WITH $message_bodies,
fixes AS (
    SELECT DISTINCT
        body ->> 'id' AS id,
        body ->> 'deviceId' AS device_id,
        event_time,
        TRY_CAST((body -> 'speed')::VARCHAR AS DOUBLE) AS speed
    FROM message_bodies
    WHERE topic = 'gps_data' AND json_type(body, 'id') = 'VARCHAR' AND json_type(body, 'deviceId') = 'VARCHAR'
        AND speed >= 0 AND abs(epoch_us(event_time) - epoch_us(appended_at)) <= 120000000
)
SELECT
    device_id,
    time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    count(*) AS n_fixes,
    avg(speed) AS mean_speed,
    max(speed) AS max_speed
FROM fixes
GROUP BY ALL
