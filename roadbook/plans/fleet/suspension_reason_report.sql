WITH suspensions AS (
    SELECT DISTINCT
        *,
        date_trunc('week', timezone('UTC', event_time))::DATE AS week_start,
        CASE WHEN regexp_matches(description, '^[0-9]+ suspensions: ')
            THEN nullif(trim(description[strpos(description, ':') + 1:], ' '), '') END AS stated
    FROM failures_data
    WHERE id IS NOT NULL AND event_time IS NOT NULL AND num_failures > 0
)
SELECT
    week_start,
    coalesce(stated, 'unknown') AS reason,
    count(*) AS n_suspensions,
    sum(num_failures)::BIGINT AS n_faults,
    count(DISTINCT device_id) AS n_devices,
    (rank() OVER (PARTITION BY week_start ORDER BY n_faults DESC))::INT AS reason_rank
FROM suspensions
GROUP BY week_start, reason
