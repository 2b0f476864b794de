WITH $message_bodies
SELECT
    body ->> 'id' AS id,
    body ->> 'deviceId' AS device_id,
    body ->> 'incidentId' AS incident_id,
    body ->> 'type' AS incident_type,
    event_time,
    body ->> 'location' AS location_json,
    body ->> 'status' AS incident_status,
    body ->> 'description' AS description
FROM message_bodies
WHERE topic = 'emergency_data'
