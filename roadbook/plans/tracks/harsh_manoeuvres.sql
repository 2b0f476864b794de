WITH steps AS (
    SELECT
        track_id,
        point_no,
        row_number() OVER w AS n,
        lag(point_no) OVER w AS from_no,
        lag(point_time) OVER w AS from_time,
        (epoch_us(point_time) - epoch_us(from_time)) / 1e6 AS seconds,
        CASE WHEN seconds > 0 AND seconds <= 5 THEN (speed - lag(speed) OVER w) / 3.6 / seconds END AS ms2,
        CASE WHEN ms2 >= 2.941995 THEN 'acceleration' WHEN ms2 <= -2.941995 THEN 'braking' END AS kind
    FROM track_points
    WHERE point_time IS NOT NULL AND speed BETWEEN 0 AND 250
    WINDOW w AS (PARTITION BY track_id ORDER BY point_no)
)
SELECT
    track_id, min(from_no) AS first_point_no, max(point_no) AS last_point_no, kind,
    arg_min(from_time, n) AS started_at, max(abs(ms2)) AS peak_ms2
FROM (SELECT *, n - row_number() OVER (PARTITION BY track_id, kind ORDER BY n) AS run FROM steps)
WHERE kind IS NOT NULL
GROUP BY track_id, kind, run
