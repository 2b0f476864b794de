SELECT
    table_name,
    CASE WHEN event_time < '2024-05-27' THEN 'archive' ELSE 'live' END AS tier,
    event_time::DATE AS event_date,
    count(*) AS n_rows,
    count(DISTINCT device_id) AS n_devices,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM (
    SELECT 'vehicle_data' AS table_name, device_id, event_time FROM vehicle_data
    UNION ALL SELECT 'gps_data', device_id, event_time FROM gps_data
    UNION ALL SELECT 'traffic_data', device_id, event_time FROM traffic_data
    UNION ALL SELECT 'weather_data', device_id, event_time FROM weather_data
    UNION ALL SELECT 'emergency_data', device_id, event_time FROM emergency_data
    UNION ALL SELECT 'failures_data', device_id, event_time FROM failures_data
)
GROUP BY ALL
