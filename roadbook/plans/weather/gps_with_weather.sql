SELECT
    g.id, g.device_id, g.event_time, w.event_time AS weather_time,
    temperature, weather_condition, wind_speed, humidity, air_quality_index
FROM gps_data g
LEFT JOIN weather_data w
    ON w.device_id = g.device_id AND w.event_time BETWEEN g.event_time - INTERVAL 10 MINUTE AND g.event_time
WHERE g.id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY g.id
    ORDER BY w.event_time DESC, temperature DESC NULLS LAST, weather_condition DESC NULLS LAST,
        wind_speed DESC NULLS LAST, humidity DESC NULLS LAST, air_quality_index DESC NULLS LAST
) = 1
