WITH RECURSIVE candidates AS (
    SELECT *, track_id AS clock, INTERVAL 10 MINUTE AS gap,
        row_number() OVER (PARTITION BY track_id ORDER BY point_no) AS n
    FROM track_points
    WHERE point_time IS NOT NULL
),
$held_readings
SELECT * EXCLUDE (weather_at, air_at) FROM held_readings WHERE weather_at IS NOT NULL AND air_at IS NOT NULL
