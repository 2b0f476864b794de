SELECT DISTINCT *
FROM vehicle_data
WHERE id IS NOT NULL AND event_time IS NOT NULL
ORDER BY event_time DESC, id
LIMIT 10
