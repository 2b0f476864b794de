-- Each of the "candidates" with the answers held at it, when the throttled ones refresh.
$throttled,
$service_answers,
fetched AS (
    SELECT t.clock, t.n, a.*
    FROM throttled t
    JOIN service_answers a ON a.device_id = t.device_id AND a.requested_at <= t.point_time
    QUALIFY row_number() OVER (PARTITION BY t.clock, t.n, service ORDER BY requested_at DESC, response_id DESC) = 1
),
held_readings AS (
    SELECT
        c.track_id, c.point_no, t.n IS NOT NULL AS refreshed,
        w.temperature, w.weather_condition, w.wind_speed, w.humidity, a.air_quality_index,
        w.requested_at AS weather_at, a.requested_at AS air_at
    FROM candidates c
    LEFT JOIN throttled t ON t.clock = c.clock AND t.n = c.n
    ASOF LEFT JOIN (FROM fetched WHERE succeeded AND service = 'weather') w ON c.clock = w.clock AND c.n >= w.n
    ASOF LEFT JOIN (FROM fetched WHERE succeeded AND service = 'air') a ON c.clock = a.clock AND c.n >= a.n
)
