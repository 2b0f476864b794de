WITH records AS (
    SELECT *, timezone('UTC', event_time)::DATE AS utc_date
    FROM (
        SELECT DISTINCT 'fix' AS kind, * FROM gps_data
        UNION ALL BY NAME SELECT DISTINCT 'test' AS kind, * FROM failures_data
        UNION ALL BY NAME SELECT DISTINCT 'report' AS kind, * FROM emergency_data
    )
    WHERE id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    device_id,
    date_trunc('week', utc_date)::DATE AS week_start,
    count(*) FILTER (kind = 'fix') AS n_fixes,
    (count(DISTINCT utc_date) FILTER (kind = 'fix'))::INT AS n_days,
    avg(speed) FILTER (isfinite(speed) AND speed >= 0) AS mean_speed,
    count(*) FILTER (kind = 'test') AS n_test_ticks,
    count(*) FILTER (num_failures > 0) AS n_suspensions,
    coalesce(sum(num_failures) FILTER (num_failures > 0), 0)::BIGINT AS n_faults,
    count(DISTINCT incident_id) FILTER (kind = 'report' AND incident_type = 'Accident') AS n_accidents,
    rank() OVER (PARTITION BY week_start ORDER BY n_faults DESC) AS fault_rank
FROM records
GROUP BY device_id, week_start
