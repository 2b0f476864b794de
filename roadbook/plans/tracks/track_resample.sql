WITH points AS (
    SELECT track_id, epoch_us(point_time) AS t, latitude, longitude
    FROM track_points
    WHERE point_time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY track_id, point_time ORDER BY point_no) = 1
),
steps AS (SELECT *, lead(points) OVER (PARTITION BY track_id ORDER BY t) AS ahead FROM points),
ticks AS (
    SELECT track_id, t AS tick, latitude, longitude, false AS interpolated FROM points WHERE t % 10000000 = 0
    UNION ALL
    SELECT
        track_id,
        tick,
        latitude + (ahead.latitude - latitude) * (tick - t) / (ahead.t - t),
        longitude + (ahead.longitude - longitude) * (tick - t) / (ahead.t - t),
        true
    FROM (SELECT *, (t // 10000000 + unnest(range(7))) * 10000000 AS tick FROM steps WHERE ahead.t - t <= 60000000)
    WHERE tick > t AND tick < ahead.t
)
SELECT track_id, timezone('UTC', make_timestamp(tick)) AS grid_time, latitude, longitude, interpolated FROM ticks
