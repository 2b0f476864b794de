WITH records AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY device_id ORDER BY event_time, id) AS n,
        n - row_number() OVER (PARTITION BY device_id, make, model, model_year, fuel_type ORDER BY event_time, id)
            AS run
    FROM (SELECT DISTINCT id, device_id, event_time, make, model, model_year, fuel_type FROM vehicle_data)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    device_id, row_number() OVER w AS version_no, make, model, model_year, fuel_type,
    min(event_time) AS valid_from, lead(min(event_time)) OVER w AS valid_to, count(*) AS n_records
FROM records
GROUP BY device_id, make, model, model_year, fuel_type, run
WINDOW w AS (PARTITION BY device_id ORDER BY min(n))
