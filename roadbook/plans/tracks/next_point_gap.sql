SELECT
    track_id,
    point_no,
    (lead(epoch_us(point_time)) OVER (PARTITION BY track_id ORDER BY point_no) - epoch_us(point_time)) / 1e6 AS gap_s,
    CASE WHEN gap_s IS NOT NULL THEN least(gap_s, 2) END AS pause_s
FROM track_points
