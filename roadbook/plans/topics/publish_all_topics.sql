SELECT topic, count(*) AS n_messages, count(DISTINCT msg_key) AS n_keys
FROM (
    SELECT 'vehicle_data' AS topic, id AS msg_key FROM vehicle_data
    UNION ALL SELECT 'gps_data', id FROM gps_data
    UNION ALL SELECT 'traffic_data', id FROM traffic_data
    UNION ALL SELECT 'weather_data', device_id FROM weather_data
    UNION ALL SELECT 'emergency_data', id FROM emergency_data
)
WHERE msg_key IS NOT NULL
GROUP BY topic
