-- The rows of "vehicles" as the dashboard shows them.
flat_vehicles AS (
    SELECT
        id, device_id, event_time, speed,
        TRY_CAST((TRY_CAST(location_json AS JSON) -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
        TRY_CAST((TRY_CAST(location_json AS JSON) -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
        strftime(timezone('UTC', event_time), '%Y-%m-%d') AS date_text,
        hour(timezone('UTC', event_time))::INT AS hour_no,
        minute(timezone('UTC', event_time))::INT AS minute_no,
        second(timezone('UTC', event_time))::INT AS second_no
    FROM vehicles
)
