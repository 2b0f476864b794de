WITH RECURSIVE $located_fixes,
dated AS (SELECT *, timezone('UTC', event_time)::DATE AS ride_date, epoch_us(event_time) AS t FROM located_fixes),
legs AS (
    SELECT x.ride_date, x.device_id, y.device_id AS partner,
        x.latitude AS lat1, x.longitude AS lon1, y.latitude AS lat2, y.longitude AS lon2
    FROM dated x
    JOIN dated y ON x.ride_date = y.ride_date AND x.device_id <> y.device_id AND abs(x.t - y.t) <= 20000000
),
$measured_legs,
links AS (SELECT ride_date, device_id, partner FROM measured_legs WHERE metres <= 150 GROUP BY ALL HAVING count(*) >= 3),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.ride_date, r.device_id, l.partner
    FROM reachable r
    JOIN links l ON l.ride_date = r.ride_date AND l.device_id = r.partner
)
SELECT ride_date, device_id, min(partner) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
