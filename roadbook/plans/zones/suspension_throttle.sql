WITH RECURSIVE $zone_points,
candidates AS (
    SELECT *, device_id AS clock, INTERVAL 5 MINUTE AS gap,
        row_number() OVER (PARTITION BY device_id ORDER BY point_time, track_id, point_no) AS n
    FROM zone_points
    WHERE point_time IS NOT NULL
),
$throttled
SELECT track_id, point_no, device_id, point_time, accepted_no AS suspension_no FROM throttled
