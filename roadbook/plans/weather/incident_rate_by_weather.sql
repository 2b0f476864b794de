WITH happenings AS (
    SELECT DISTINCT 'fix' AS kind, id, device_id, event_time
    FROM gps_data
    WHERE id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL
    UNION ALL
    SELECT 'incident', id, device_id, event_time
    FROM emergency_data
    WHERE id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL AND incident_id IS NOT NULL
        AND incident_type <> 'None'
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY event_time, id) = 1
),
described AS (
    SELECT kind, weather_condition
    FROM happenings h
    LEFT JOIN weather_data w ON w.device_id = h.device_id AND weather_condition IS NOT NULL
        AND w.event_time BETWEEN h.event_time - INTERVAL 10 MINUTE AND h.event_time
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY w.event_time DESC, weather_condition) = 1
)
SELECT
    weather_condition,
    count(*) FILTER (kind = 'fix') AS n_fixes,
    count(*) FILTER (kind = 'incident') AS n_incidents,
    1000 * n_incidents / nullif(n_fixes, 0) AS per_1000_fixes
FROM described
GROUP BY weather_condition
