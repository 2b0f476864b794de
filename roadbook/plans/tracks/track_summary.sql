WITH RECURSIVE legs AS (
    SELECT track_id, lag(latitude) OVER w AS lat1, lag(longitude) OVER w AS lon1, latitude AS lat2, longitude AS lon2
    FROM track_points
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    WINDOW w AS (PARTITION BY track_id ORDER BY point_no)
),
$measured_legs,
rises AS (
    SELECT track_id, elevation - lag(elevation) OVER (PARTITION BY track_id ORDER BY point_no) AS rise
    FROM track_points
    WHERE isfinite(elevation)
)
SELECT
    track_id,
    count(*) AS n_points,
    min(point_time) AS start_time,
    max(point_time) AS end_time,
    (SELECT coalesce(sum(metres), 0) / 1000 FROM measured_legs m WHERE m.track_id = p.track_id) AS path_km,
    sum(step_km) FILTER (isfinite(step_km)) AS recorded_km,
    max(speed) FILTER (isfinite(speed) AND speed >= 0) AS max_speed,
    (SELECT coalesce(sum(rise), 0) FROM rises r WHERE r.track_id = p.track_id AND rise > 0) AS climb_m
FROM track_points p
GROUP BY track_id
