-- Adds metres to "legs" from lat1, lon1 to lat2, lon2, by Vincenty's method. Not for nearly opposite points.
vincenty(leg, step, guess, metres) AS (
    SELECT legs, 0, radians(lon2 - lon1), 0::DOUBLE FROM legs
    UNION ALL
    SELECT
        leg,
        step + 1,
        radians(leg.lon2 - leg.lon1)
            + (1 - c) * f * sin_az * (arc + c * sin_arc * (mid + c * cos_arc * (2 * mid * mid - 1))),
        6378137 * (1 - f) * a * (arc - b * sin_arc * (mid + b / 4 * (cos_arc * (2 * mid * mid - 1)
            - b / 6 * mid * (4 * sin_arc * sin_arc - 3) * (4 * mid * mid - 3))))
    FROM (
        SELECT
            leg,
            step,
            1 / 298.257223563::DOUBLE AS f,
            atan((1 - f) * tan(radians(leg.lat1))) AS u1,
            atan((1 - f) * tan(radians(leg.lat2))) AS u2,
            sqrt((cos(u2) * sin(guess)) ^ 2 + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(guess)) ^ 2) AS sin_arc,
            sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(guess) AS cos_arc,
            atan2(sin_arc, cos_arc) AS arc,
            cos(u1) * cos(u2) * sin(guess) / greatest(sin_arc, 1e-300) AS sin_az
        FROM vincenty
        WHERE step < 6
    ), LATERAL (
        SELECT
            1 - sin_az * sin_az AS cos2_az,
            cos_arc - 2 * sin(u1) * sin(u2) / greatest(cos2_az, 1e-16) AS mid,
            f / 16 * cos2_az * (4 + f * (4 - 3 * cos2_az)) AS c,
            cos2_az * (1 / (1 - f) ^ 2 - 1) AS k,
            1 + k / 16384 * (4096 + k * (-768 + k * (320 - 175 * k))) AS a,
            k / 1024 * (256 + k * (-128 + k * (74 - 47 * k))) AS b
    )
),
measured_legs AS (SELECT leg.*, metres FROM vincenty WHERE step = 6)
