WITH records AS (
    SELECT DISTINCT
        id,
        device_id,
        coalesce(nullif(lower(trim(fuel_type, ' ')), ''), 'unknown') AS fuel_type,
        coalesce(nullif(lower(trim(make, ' ')), ''), 'unknown') AS make,
        coalesce(nullif(lower(trim(model, ' ')), ''), 'unknown') AS model,
        CASE WHEN isfinite(speed) AND speed >= 0 THEN speed END AS speed
    FROM vehicle_data
    WHERE id IS NOT NULL
)
SELECT
    fuel_type, make, model,
    count(*) AS n_records, count(DISTINCT device_id) AS n_devices, avg(speed) AS mean_speed, max(speed) AS max_speed
FROM records
GROUP BY ROLLUP (fuel_type, make, model)
