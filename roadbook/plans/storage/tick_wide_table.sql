WITH v AS (
    SELECT device_id, event_time, arg_min(t, id) AS r, count(DISTINCT id) AS n FROM vehicle_data t GROUP BY ALL
),
g AS (SELECT device_id, event_time, arg_min(t, id) AS r, count(DISTINCT id) AS n FROM gps_data t GROUP BY ALL),
c AS (SELECT device_id, event_time, arg_min(t, id) AS r, count(DISTINCT id) AS n FROM traffic_data t GROUP BY ALL),
e AS (SELECT device_id, event_time, arg_min(t, id) AS r, count(DISTINCT id) AS n FROM emergency_data t GROUP BY ALL)
SELECT
    device_id, event_time,
    v.r.id AS vehicle_record_id, v.r.speed, v.r.make,
    g.r.id AS gps_record_id, g.r.latitude, g.r.longitude, g.r.direction,
    c.r.camera_id, e.r.incident_type, e.r.incident_status,
    list_sum([v.n, g.n, c.n, e.n])::BIGINT AS n_records
FROM v
FULL JOIN g USING (device_id, event_time)
FULL JOIN c USING (device_id, event_time)
FULL JOIN e USING (device_id, event_time)
WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND n_records > 0
