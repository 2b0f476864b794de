WITH reports AS (
    SELECT DISTINCT id, device_id, event_time
    FROM emergency_data
    WHERE id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL
        AND incident_type = 'Accident' AND incident_status = 'Active'
),
fixes AS (SELECT DISTINCT * FROM gps_data WHERE id IS NOT NULL AND isfinite(speed) AND speed >= 0)
SELECT r.*, count(f.id) AS n_fixes, max(speed) AS max_speed, last(speed ORDER BY f.event_time, f.id) AS last_speed
FROM reports r
LEFT JOIN fixes f
    ON f.device_id = r.device_id AND f.event_time BETWEEN r.event_time - INTERVAL 2 MINUTE AND r.event_time
GROUP BY ALL
