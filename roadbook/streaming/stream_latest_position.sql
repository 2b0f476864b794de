WITH $located_fixes
SELECT device_id, id, event_time, latitude, longitude, speed, direction
FROM located_fixes
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY event_time DESC, id DESC) = 1
