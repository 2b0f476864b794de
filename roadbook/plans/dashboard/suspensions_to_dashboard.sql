WITH $message_bodies,
$typed_members,
sent AS (
    SELECT *, CASE topic
        WHEN 'weather_data' THEN texts['id']
        WHEN 'failures_data' THEN coalesce(texts['deviceId'], texts['deviceID'])
        ELSE texts['deviceId']
    END AS device_id
    FROM typed_members
    WHERE event_time IS NOT NULL AND device_id IS NOT NULL
),
suspensions AS (
    SELECT *, texts['id'] AS id, TRY_CAST(body ->> 'num_failures' AS INT) AS num_failures
    FROM sent
    WHERE topic = 'failures_data' AND id IS NOT NULL AND json_type(body, 'num_failures') LIKE '%BIGINT'
        AND num_failures > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY partition_no, offset_no) = 1
),
latest AS (
    SELECT s.id, r.topic, r.texts, r.numbers
    FROM suspensions s
    JOIN sent r ON r.device_id = s.device_id AND r.event_time BETWEEN s.event_time - INTERVAL 10 MINUTE AND s.event_time
    QUALIFY row_number() OVER (PARTITION BY s.id, r.topic ORDER BY r.event_time DESC, r.partition_no, r.offset_no) = 1
)
SELECT
    s.id, device_id, event_time, num_failures, s.texts['description'] AS description,
    TRY_CAST((body -> 'location' -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
    TRY_CAST((body -> 'location' -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
    v.numbers['speed'] AS speed,
    w.texts['weatherCondition'] AS weather_condition,
    w.numbers['temperature'] AS temperature
FROM suspensions s
LEFT JOIN latest v ON v.id = s.id AND v.topic = 'vehicle_data'
LEFT JOIN latest w ON w.id = s.id AND w.topic = 'weather_data'
