-- Each timed report on a real incident that has an id and a real position, once.
located_reports AS (
    SELECT DISTINCT
        *,
        TRY_CAST((TRY_CAST(location_json AS JSON) -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
        TRY_CAST((TRY_CAST(location_json AS JSON) -> 'longitude')::VARCHAR AS DOUBLE) AS longitude
    FROM emergency_data
    WHERE id IS NOT NULL AND event_time IS NOT NULL AND incident_type <> 'None'
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
)
