WITH $service_answers
SELECT response_id, device_id, requested_at, temperature, weather_condition, wind_speed, humidity
FROM service_answers
WHERE service = 'weather' AND succeeded
