WITH inside AS (
    SELECT *, CASE WHEN point_time >= max(point_time) OVER zone - INTERVAL 365 DAY THEN point_time END AS sound_time
    FROM ($geofence_visits) JOIN track_points USING (track_id)
    WHERE point_no BETWEEN first_point_no AND last_point_no AND abs(latitude) <= 90 AND abs(longitude) <= 180
    WINDOW zone AS (PARTITION BY track_id, fence_id)
),
stays AS (
    SELECT fence_id, min(sound_time) AS begins, max(sound_time) AS until
    FROM inside
    GROUP BY track_id, fence_id, first_point_no
),
by_date AS (
    SELECT *, greatest(begins, midnight) AS came, least(until, midnight + INTERVAL 1 DAY) AS went
    FROM (SELECT *, unnest(generate_series(date_trunc('day', begins), until, INTERVAL 1 DAY)) AS midnight FROM stays)
)
SELECT
    fence_id,
    midnight::DATE AS visit_date,
    count(*) FILTER (begins >= midnight) AS n_visits,
    (sum(epoch_us(went) - epoch_us(came)) / 1e6)::DOUBLE AS stayed_s,
    max((
        SELECT count(*) FROM stays WHERE stays.fence_id = by_date.fence_id AND came BETWEEN stays.begins AND stays.until
    )) AS peak_riders
FROM by_date
GROUP BY fence_id, visit_date
UNION ALL
SELECT fence_id, NULL, count(*), NULL, NULL FROM stays WHERE begins IS NULL GROUP BY fence_id
