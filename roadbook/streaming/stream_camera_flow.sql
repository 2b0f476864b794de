SELECT
    camera_id,
    time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(earlier) AS window_start,
    count(DISTINCT id) AS n_sightings,
    count(DISTINCT device_id) AS n_devices
FROM traffic_data, (VALUES (0), (5), (10)) AS starts(earlier)
WHERE id IS NOT NULL AND camera_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
