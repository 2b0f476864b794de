WITH RECURSIVE legs AS (
    SELECT
        track_id, point_no, (epoch_us(point_time) - lag(epoch_us(point_time)) OVER w) / 1e6 AS seconds,
        lag(latitude) OVER w AS lat1, lag(longitude) OVER w AS lon1, latitude AS lat2, longitude AS lon2
    FROM track_points
    WHERE point_time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    WINDOW w AS (PARTITION BY track_id ORDER BY point_no)
),
$measured_legs
SELECT
    track_id,
    point_no,
    CASE WHEN seconds > 0 THEN 3.6 * metres / seconds END AS speed_in,
    lead(speed_in) OVER (PARTITION BY track_id ORDER BY point_no) AS speed_out
FROM measured_legs
QUALIFY speed_in > 300 AND speed_out > 300
