WITH $message_bodies
SELECT
    body ->> 'id' AS id,
    body ->> 'deviceId' AS device_id,
    event_time,
    TRY_CAST((body -> 'speed')::VARCHAR AS DOUBLE) AS speed,
    body ->> 'direction' AS direction,
    TRY_CAST((body -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
    TRY_CAST((body -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
    body ->> 'vehicleType' AS vehicle_type
FROM message_bodies
WHERE topic = 'gps_data'
