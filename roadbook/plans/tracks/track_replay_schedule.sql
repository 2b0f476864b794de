SELECT
    track_id,
    point_no,
    coalesce(sum(greatest(pause_s, 0)) OVER (
        PARTITION BY track_id ORDER BY point_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS due_s
FROM ($next_point_gap)
