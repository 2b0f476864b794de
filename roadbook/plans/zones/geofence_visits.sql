WITH RECURSIVE points AS (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY point_no) AS n
    FROM track_points
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
legs AS (
    SELECT track_id, point_no, point_time, n, fence_id, radius_km,
        f.latitude AS lat1, f.longitude AS lon1, p.latitude AS lat2, p.longitude AS lon2
    FROM points p
    JOIN geofences f ON abs(p.latitude - f.latitude) * 110 <= radius_km
    WHERE abs(f.latitude) <= 90 AND abs(f.longitude) <= 180 AND isfinite(radius_km) AND radius_km > 0
),
$measured_legs,
inside AS (
    SELECT *, n - row_number() OVER (PARTITION BY track_id, fence_id ORDER BY n) AS visit
    FROM measured_legs
    WHERE metres <= radius_km * 1000
)
SELECT
    track_id, fence_id, min(point_no) AS first_point_no, max(point_no) AS last_point_no, count(*) AS n_points,
    first(point_time ORDER BY n) AS entered_at, last(point_time ORDER BY n) AS left_at
FROM inside
GROUP BY track_id, fence_id, visit
