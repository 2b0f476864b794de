WITH $message_bodies,
$typed_members,
fixes AS (
    SELECT DISTINCT *, floor(latitude * 100)::INT AS cell_lat, floor(longitude * 100)::INT AS cell_lon
    FROM (
        SELECT false AS is_live, id, device_id, event_time, speed, latitude, longitude FROM gps_data
        UNION ALL
        SELECT true, texts['id'], texts['deviceId'], event_time,
            numbers['speed'], numbers['latitude'], numbers['longitude']
        FROM typed_members WHERE topic = 'gps_data'
    )
    WHERE id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL AND speed BETWEEN 0 AND 250
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
),
usual AS (
    SELECT cell_lat, cell_lon, avg(speed) AS usual_speed FROM fixes WHERE NOT is_live GROUP BY ALL HAVING count(*) >= 20
)
SELECT
    cell_lat, cell_lon, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
    count(DISTINCT device_id) AS n_devices, avg(speed) AS mean_speed, usual_speed
FROM fixes JOIN usual USING (cell_lat, cell_lon)
WHERE is_live
GROUP BY ALL
HAVING n_devices >= 2 AND mean_speed < usual_speed / 2
