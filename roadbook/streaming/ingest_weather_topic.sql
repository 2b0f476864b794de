WITH $message_bodies
SELECT
    body ->> 'id' AS device_id,
    event_time,
    TRY_CAST((body -> 'temperature')::VARCHAR AS DOUBLE) AS temperature,
    body ->> 'weatherCondition' AS weather_condition,
    TRY_CAST((body -> 'windSpeed')::VARCHAR AS DOUBLE) AS wind_speed,
    CASE WHEN json_type(body, 'humidity') LIKE '%BIGINT' THEN TRY_CAST(body ->> 'humidity' AS INT) END AS humidity,
    CASE WHEN json_type(body, 'airQualityIndex') LIKE '%BIGINT' THEN TRY_CAST(body ->> 'airQualityIndex' AS INT) END
        AS air_quality_index
FROM message_bodies
WHERE topic = 'weather_data'
