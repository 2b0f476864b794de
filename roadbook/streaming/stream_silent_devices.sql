SELECT device_id, event_time AS last_seen, event_time + INTERVAL 5 MINUTE AS alert_at
FROM (SELECT DISTINCT device_id, event_time FROM gps_data)
WHERE device_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY coalesce(lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time), max(event_time) OVER ()) > alert_at
