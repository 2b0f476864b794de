-- Each located fix with its place among its device's fixes and the number of its trip.
$located_fixes,
trip_fixes AS (
    SELECT *, 1 + count(*) FILTER (paused) OVER (PARTITION BY device_id ORDER BY n) AS trip_no
    FROM (
        SELECT *, row_number() OVER w AS n, event_time > lag(event_time) OVER w + INTERVAL 10 MINUTE AS paused
        FROM located_fixes
        WINDOW w AS (PARTITION BY device_id ORDER BY event_time, id)
    )
)
