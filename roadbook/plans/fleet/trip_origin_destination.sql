WITH $trip_fixes,
trips AS (
    SELECT device_id, arg_min(f, n) AS origin, arg_max(f, n) AS destination
    FROM trip_fixes f
    GROUP BY device_id, trip_no
    HAVING count(*) > 1
)
SELECT
    floor(origin.latitude * 100)::INT AS from_lat,
    floor(origin.longitude * 100)::INT AS from_lon,
    floor(destination.latitude * 100)::INT AS to_lat,
    floor(destination.longitude * 100)::INT AS to_lon,
    count(*) AS n_trips,
    count(DISTINCT device_id) AS n_devices,
    avg(epoch_us(destination.event_time) - epoch_us(origin.event_time)) / 1e6 AS mean_duration_s
FROM trips
GROUP BY ALL
