-- The track points inside the test zone, with their distance from its centre.
legs AS (
    SELECT *, 36.70828195217619::DOUBLE AS lat1, -4.465170324163806::DOUBLE AS lon1, latitude AS lat2, longitude AS lon2
    FROM track_points
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
$measured_legs,
zone_points AS (
    SELECT track_id, point_no, device_id, point_time, metres / 1000 AS distance_km
    FROM measured_legs
    WHERE metres <= 1000
)
