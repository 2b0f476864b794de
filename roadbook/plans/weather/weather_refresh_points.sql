WITH RECURSIVE candidates AS (
    SELECT *, device_id AS clock, INTERVAL 10 MINUTE AS gap,
        row_number() OVER (PARTITION BY device_id ORDER BY point_time, track_id, point_no) AS n
    FROM track_points
    WHERE point_time IS NOT NULL
),
$throttled
SELECT track_id, point_no, device_id, point_time, latitude, longitude, accepted_no AS refresh_no FROM throttled
