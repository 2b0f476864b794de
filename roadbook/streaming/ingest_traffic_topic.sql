WITH $message_bodies
SELECT
    body ->> 'id' AS id,
    body ->> 'deviceId' AS device_id,
    body ->> 'cameraId' AS camera_id,
    body ->> 'location' AS location_json,
    event_time,
    body ->> 'snapshot' AS snapshot_b64
FROM message_bodies
WHERE topic = 'traffic_data'
