WITH readings AS (
    SELECT device_id, timezone('UTC', event_time) AS begins, max(air_quality_index) AS air_quality_index
    FROM weather_data
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND air_quality_index IS NOT NULL
    GROUP BY ALL
),
spans AS (
    SELECT *, least(lead(begins) OVER (PARTITION BY device_id ORDER BY begins), begins + INTERVAL 10 MINUTE) AS ends
    FROM readings
)
SELECT
    device_id,
    begins::DATE + later AS exposure_date,
    air_quality_index,
    sum(greatest(epoch_us(least(ends, begins::DATE + later + 1)) - epoch_us(greatest(begins, begins::DATE + later)), 0))
        / 1e6 AS exposure_s
FROM spans, (VALUES (0), (1)) AS days(later)
GROUP BY ALL
HAVING exposure_s > 0
