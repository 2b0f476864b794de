WITH passages AS (
    SELECT
        camera_id AS from_camera,
        lead(camera_id) OVER w AS to_camera,
        (lead(epoch_us(event_time)) OVER w - epoch_us(event_time)) / 1e6 AS seconds
    FROM (SELECT DISTINCT id, device_id, camera_id, event_time FROM traffic_data)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW w AS (PARTITION BY device_id ORDER BY event_time, id)
)
SELECT
    from_camera, to_camera, count(*) AS n_passages,
    min(seconds) AS min_s, median(seconds) AS median_s, max(seconds) AS max_s
FROM passages
WHERE from_camera <> to_camera AND seconds > 0 AND seconds <= 600
GROUP BY ALL
