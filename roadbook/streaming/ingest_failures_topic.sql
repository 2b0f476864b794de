WITH $message_bodies
SELECT
    body ->> 'id' AS id,
    coalesce(body ->> 'deviceId', body ->> 'deviceID') AS device_id,
    body ->> 'incidentId' AS incident_id,
    body ->> 'type' AS incident_type,
    event_time,
    body ->> 'location' AS location_json,
    body ->> 'description' AS description,
    CASE WHEN json_type(body, 'num_failures') LIKE '%BIGINT' THEN TRY_CAST(body ->> 'num_failures' AS INT) END
        AS num_failures
FROM message_bodies
WHERE topic = 'failures_data'
