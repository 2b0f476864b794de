WITH points AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY track_id ORDER BY point_no)
            - row_number() OVER (PARTITION BY track_id, speed < 2 ORDER BY point_no) AS run
    FROM track_points
    WHERE point_time IS NOT NULL AND isfinite(speed) AND speed >= 0
)
SELECT
    track_id,
    min(point_no) AS first_point_no,
    max(point_no) AS last_point_no,
    count(*) AS n_points,
    arg_min(point_time, point_no) AS started_at,
    (epoch_us(arg_max(point_time, point_no)) - epoch_us(started_at)) / 1e6 AS duration_s,
    arg_min(latitude, point_no) AS latitude,
    arg_min(longitude, point_no) AS longitude
FROM points
WHERE speed < 2
GROUP BY track_id, run
HAVING duration_s >= 30
