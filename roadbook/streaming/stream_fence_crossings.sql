WITH RECURSIVE $located_fixes,
legs AS (
    SELECT *, 36.70828195217619::DOUBLE AS lat1, -4.465170324163806::DOUBLE AS lon1, latitude AS lat2, longitude AS lon2
    FROM located_fixes
),
$measured_legs
SELECT id, device_id, event_time, if(metres <= 1000, 'enter', 'leave') AS crossing
FROM measured_legs
QUALIFY crossing <> lag(crossing, 1, 'leave') OVER (PARTITION BY device_id ORDER BY event_time, id)
