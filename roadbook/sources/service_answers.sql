-- Every response with the fields of both services, and whether those of its own service are all there.
service_answers AS (
    SELECT
        * EXCLUDE (body),
        TRY_CAST((body -> '$.main.temp')::VARCHAR AS DOUBLE) AS temperature,
        CASE WHEN json_type(body, '$.weather[0].main') = 'VARCHAR' THEN body ->> '$.weather[0].main' END
            AS weather_condition,
        TRY_CAST((body -> '$.wind.speed')::VARCHAR AS DOUBLE) AS wind_speed,
        CASE WHEN json_type(body, '$.main.humidity') LIKE '%BIGINT'
            THEN TRY_CAST(body ->> '$.main.humidity' AS INT) END AS humidity,
        CASE WHEN json_type(body, '$.list[0].main.aqi') LIKE '%BIGINT'
            THEN TRY_CAST(body ->> '$.list[0].main.aqi' AS INT) END AS air_quality_index,
        CASE service
            WHEN 'weather' THEN temperature + wind_speed + humidity IS NOT NULL AND weather_condition IS NOT NULL
            WHEN 'air' THEN air_quality_index IS NOT NULL
        END AS succeeded
    FROM (SELECT *, CASE WHEN http_status = 200 THEN TRY_CAST(body_json AS JSON) END AS body FROM api_responses)
)
