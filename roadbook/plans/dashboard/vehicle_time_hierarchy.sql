WITH vehicles AS (SELECT DISTINCT * FROM vehicle_data WHERE id IS NOT NULL AND event_time IS NOT NULL),
$flat_vehicles
SELECT
    date_text, hour_no, minute_no, second_no,
    count(*) AS n_records,
    count(DISTINCT device_id) AS n_devices,
    avg(speed) FILTER (isfinite(speed) AND speed >= 0) AS mean_speed
FROM flat_vehicles
GROUP BY date_text, ROLLUP (hour_no, minute_no, second_no)
