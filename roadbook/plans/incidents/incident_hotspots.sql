WITH RECURSIVE $located_reports,
cells AS (
    SELECT floor(latitude * 500)::INT AS cell_lat, floor(longitude * 500)::INT AS cell_lon, count(*) AS n_incidents
    FROM (FROM located_reports QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY event_time, id) = 1)
    WHERE incident_id IS NOT NULL
    GROUP BY ALL
),
reachable(cell_lat, cell_lon, lat, lon, n) AS (
    SELECT cell_lat, cell_lon, cell_lat, cell_lon, n_incidents FROM cells WHERE n_incidents >= 2
    UNION
    SELECT r.cell_lat, r.cell_lon, c.cell_lat, c.cell_lon, c.n_incidents
    FROM reachable r
    JOIN cells c ON abs(c.cell_lat - r.lat) <= 1 AND abs(c.cell_lon - r.lon) <= 1 AND c.n_incidents >= 2
)
SELECT
    cell_lat, cell_lon, n_incidents,
    min(lat) AS spot_lat, first(lon ORDER BY lat, lon) AS spot_lon, sum(n)::BIGINT AS spot_incidents
FROM cells
LEFT JOIN reachable USING (cell_lat, cell_lon)
GROUP BY ALL
