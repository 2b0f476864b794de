WITH vehicles AS (SELECT DISTINCT * FROM vehicle_data WHERE id IS NOT NULL),
$flat_vehicles
SELECT id, device_id, event_time, CASE WHEN isfinite(speed) THEN speed END AS speed, latitude, longitude
FROM flat_vehicles
