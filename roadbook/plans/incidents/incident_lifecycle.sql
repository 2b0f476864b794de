WITH reports AS (
    SELECT *, min(event_time) FILTER (incident_status = 'Active') OVER (PARTITION BY incident_id) AS opened_at
    FROM (SELECT DISTINCT * FROM emergency_data)
    WHERE id IS NOT NULL AND incident_id IS NOT NULL AND event_time IS NOT NULL AND incident_type <> 'None'
)
SELECT
    incident_id,
    count(*) AS n_reports,
    last(incident_type ORDER BY event_time, id) AS last_type,
    last(incident_status ORDER BY event_time, id) AS last_status,
    opened_at,
    min(event_time) FILTER (incident_status = 'Resolved' AND event_time >= opened_at) AS resolved_at,
    (epoch_us(resolved_at) - epoch_us(opened_at)) / 1e6 AS resolve_s,
    coalesce(max(event_time) FILTER (incident_status = 'Active') > resolved_at, false) AS reopened
FROM reports
GROUP BY incident_id, opened_at
