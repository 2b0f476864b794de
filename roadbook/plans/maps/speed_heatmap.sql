SELECT
    floor(latitude * 1000)::INT AS cell_lat,
    floor(longitude * 1000)::INT AS cell_lon,
    hour(timezone('UTC', point_time))::INT AS hour_no,
    count(*) AS n_points,
    count(DISTINCT track_id) AS n_tracks,
    avg(speed) AS mean_speed,
    mean_speed / nullif(sum(sum(speed)) OVER cell / sum(count(*)) OVER cell, 0) AS speed_ratio
FROM track_points
WHERE point_time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND isfinite(speed) AND speed >= 0
GROUP BY cell_lat, cell_lon, hour_no
WINDOW cell AS (PARTITION BY cell_lat, cell_lon)
