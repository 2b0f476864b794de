WITH ticks AS (
    SELECT
        *,
        event_time >= lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) + INTERVAL 10 MINUTE AS breaks
    FROM (SELECT DISTINCT * FROM failures_data)
    WHERE id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    device_id,
    min(event_time) AS start_time,
    max(event_time) AS end_time,
    count(*) AS n_ticks,
    count(*) FILTER (num_failures > 0) AS n_suspensions,
    coalesce(sum(num_failures) FILTER (num_failures > 0), 0)::BIGINT AS n_faults
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY device_id ORDER BY event_time) AS session_no FROM ticks)
GROUP BY device_id, session_no
