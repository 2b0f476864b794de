-- The accepted rows of "candidates", which have a clock, a place n within it, a point_time and a gap.
accepted(clock, n, point_time, accepted_no) AS (
    SELECT clock, n, point_time, 1::BIGINT FROM candidates WHERE n = 1
    UNION ALL
    SELECT c.clock, min(c.n), arg_min(c.point_time, c.n), a.accepted_no + 1
    FROM accepted a
    JOIN candidates c ON c.clock = a.clock AND c.n > a.n AND c.point_time - c.gap >= a.point_time
    GROUP BY c.clock, a.accepted_no
),
throttled AS (SELECT c.*, accepted_no FROM candidates c JOIN accepted USING (clock, n))
