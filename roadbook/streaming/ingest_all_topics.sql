WITH $message_bodies
SELECT
    topic,
    count(offset_no) AS n_rows,
    n_rows - count(event_time) AS n_untimed,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM (VALUES ('vehicle_data'), ('gps_data'), ('traffic_data'), ('weather_data'), ('emergency_data')) AS topics(topic)
LEFT JOIN message_bodies USING (topic)
GROUP BY topic
