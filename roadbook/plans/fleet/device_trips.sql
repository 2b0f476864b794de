WITH RECURSIVE $trip_fixes,
legs AS (
    SELECT *, lag(latitude) OVER w AS lat1, lag(longitude) OVER w AS lon1, latitude AS lat2, longitude AS lon2
    FROM trip_fixes
    WINDOW w AS (PARTITION BY device_id, trip_no ORDER BY n)
),
$measured_legs
SELECT
    device_id, trip_no, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS n_fixes,
    coalesce(sum(metres), 0) / 1000 AS distance_km,
    avg(speed) FILTER (isfinite(speed) AND speed >= 0) AS mean_speed
FROM measured_legs
GROUP BY ALL
