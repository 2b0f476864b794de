WITH RECURSIVE $located_fixes,
legs AS (
    SELECT *, lag(latitude) OVER w AS lat1, lag(longitude) OVER w AS lon1, latitude AS lat2, longitude AS lon2
    FROM located_fixes
    WINDOW w AS (PARTITION BY device_id ORDER BY event_time, id)
    QUALIFY event_time <= lag(event_time) OVER w + INTERVAL 1 MINUTE
),
$measured_legs
SELECT device_id, sum(n)::BIGINT AS n_leaps, max(n) AS most_in_period
FROM (
    SELECT device_id, time_bucket(INTERVAL 10 MINUTE, event_time), count(*) AS n
    FROM measured_legs
    WHERE metres > 5000
    GROUP BY ALL
)
GROUP BY device_id
HAVING most_in_period > 4
