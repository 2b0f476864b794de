WITH RECURSIVE $located_reports,
reports AS (FROM located_reports WHERE device_id IS NOT NULL AND incident_status = 'Active'),
legs AS (
    SELECT r.id, g.device_id AS witness, r.latitude AS lat1, r.longitude AS lon1, g.latitude AS lat2, g.longitude AS lon2
    FROM reports r
    JOIN gps_data g ON g.device_id <> r.device_id
        AND g.event_time BETWEEN r.event_time - INTERVAL 2 MINUTE AND r.event_time + INTERVAL 2 MINUTE
    WHERE abs(g.latitude) <= 90 AND abs(g.longitude) <= 180 AND NOT (g.latitude = 0 AND g.longitude = 0)
),
$measured_legs
SELECT
    id,
    count(DISTINCT witness) AS n_nearby,
    first(witness ORDER BY metres, witness) AS nearest_device_id,
    min(metres) AS nearest_m
FROM reports
LEFT JOIN (FROM measured_legs WHERE metres <= 500) USING (id)
GROUP BY id
