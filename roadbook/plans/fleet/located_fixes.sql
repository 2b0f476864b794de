-- Each fix that has an id, a device, a time and a real position, once.
located_fixes AS (
    SELECT DISTINCT *
    FROM gps_data
    WHERE id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
)
