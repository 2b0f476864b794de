-- The vehicle topic's messages as typed rows. A quoted number keeps its quotes as JSON text, and so is no number.
$message_bodies,
vehicle_messages AS (
    SELECT
        (appended_at, partition_no, offset_no) AS arrival,
        json_type(body, 'id') = 'VARCHAR' AS has_id,
        body ->> 'id' AS id,
        body ->> 'deviceId' AS device_id,
        event_time,
        body ->> 'location' AS location_json,
        TRY_CAST((body -> 'speed')::VARCHAR AS DOUBLE) AS speed,
        body ->> 'direction' AS direction,
        body ->> 'make' AS make,
        body ->> 'model' AS model,
        CASE WHEN json_type(body, 'year') LIKE '%BIGINT' THEN TRY_CAST(body ->> 'year' AS INT) END AS model_year,
        body ->> 'fuelType' AS fuel_type
    FROM message_bodies
    WHERE topic = 'vehicle_data'
)
