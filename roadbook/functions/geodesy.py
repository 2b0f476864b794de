"""Distances on the WGS-84 ellipsoid. A spherical model is off by metres per kilometre, too much for geofencing.

The formulas are SQL strings, so a position is a pair of column names or SQL expressions, in degrees.
When comparing a position with many others, use `place` to precompute the trigonometry.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    degrees,
    expr,
    floor,
    get,
    hypot,
    lit,
    pmod,
    when,
)

Position = tuple[str, str]
POSITION_COLUMNS: Position = ("latitude", "longitude")

# WGS-84 ellipsoid parameters.
EQUATOR_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563
MEAN_DIAMETER_M = 2 * EQUATOR_RADIUS_M * (1 - FLATTENING / 3)

# Up to this distance, chord length corrected for the Earth's mean curvature is accurate to 2 micrometres.
SHORT_RANGE_M = 5000.0
# Up to this distance, chord length corrected for the local curvature along the path is accurate to 0.2 mm.
REGIONAL_RANGE_M = 300_000.0
# Length of one degree in the planar approximation.
METRES_PER_DEGREE = 111_320.0
# Direction labels used in position records, in clockwise order.
COMPASS_POINTS = (
    "North",
    "North-East",
    "East",
    "South-East",
    "South",
    "South-West",
    "West",
    "North-West",
)

_A = f"{EQUATOR_RADIUS_M}D"
_B = f"{EQUATOR_RADIUS_M * (1 - FLATTENING)}D"
_F = f"{FLATTENING}D"
_SECOND_ECCENTRICITY2 = f"{1 / (1 - FLATTENING) ** 2 - 1}D"
_MEAN_DIAMETER = f"{MEAN_DIAMETER_M}D"


def position_from_struct(struct_col: str) -> Position:
    """Return a position referencing the ``latitude`` and ``longitude`` fields of a struct column."""
    return f"{struct_col}.latitude", f"{struct_col}.longitude"


def place() -> Column:
    """Return a struct of the row's position and its ECEF x, y and z in metres (continuous across the antimeridian)."""
    radius, height = _meridian_point("latitude")
    x, y = (
        f"{radius} * {trig_func}(radians(longitude))" for trig_func in ("cos", "sin")
    )
    return expr(f"struct(latitude, longitude, {x} AS x, {y} AS y, {height} AS z)")


def distance_m(
    start: Position, end: Position, exact_up_to_m: float = math.inf
) -> Column:
    """Return the geodesic distance in metres.

    Pass ``exact_up_to_m`` when distances beyond that limit only need to compare as greater. With a limit of at most
    `SHORT_RANGE_M`, the expression is non-iterative and stays within whole-stage code generation.
    """
    return expr(distance_sql(start, end, exact_up_to_m))


def distance_sql(start: Position, end: Position, exact_up_to_m: float) -> str:
    """Return `distance_m` as a SQL string."""
    return _geodesic_sql(_chord_length_sql(start, end), start, end, exact_up_to_m)


def place_distance_m(start: str, end: str, exact_up_to_m: float = math.inf) -> Column:
    """Return `distance_m` between two `place` columns."""
    return expr(
        _geodesic_sql(
            _place_chord_length_sql(start, end),
            position_from_struct(start),
            position_from_struct(end),
            exact_up_to_m,
        )
    )


def is_within_radius(
    start: str, end: str, radius_m: Column, max_radius_m: float
) -> Column:
    """Check whether two `place` columns are at most ``radius_m`` apart.

    Chord-length bounds resolve all but borderline cases, which fall back to the exact distance.
    """
    exact_check = place_distance_m(start, end, max_radius_m) <= radius_m
    if max_radius_m <= SHORT_RANGE_M:
        return exact_check
    lower_bound = expr(_place_chord_length_sql(start, end))
    upper_bound = lower_bound * (1 + F.pow(lower_bound / (2 * EQUATOR_RADIUS_M), 2))
    return (
        when(lower_bound > radius_m, False)
        .when(upper_bound <= radius_m, True)
        .when(upper_bound > radius_m, exact_check)
    )


def planar_distance_m(start: Position, end: Position) -> Column:
    """Return the equirectangular distance in metres, which is cheap and accurate to 1% over short distances."""
    return hypot(*_east_north_offsets_deg(start, end)) * METRES_PER_DEGREE


def heading_deg(start: Position, end: Position) -> Column:
    """Return the heading between two nearby positions, in degrees clockwise from north."""
    return degrees(atan2(*_east_north_offsets_deg(start, end)))


def compass_point(start: Position, end: Position) -> Column:
    """Return the compass direction label between two nearby positions, or null if they coincide."""
    n_points = len(COMPASS_POINTS)
    index = pmod(
        floor(heading_deg(start, end) / 360 * n_points + 0.5), lit(n_points)
    ).cast("int")
    return when(
        planar_distance_m(start, end) > 0, get(lit(list(COMPASS_POINTS)), index)
    )


def _east_north_offsets_deg(start: Position, end: Position) -> tuple[Column, Column]:
    east_offset = (
        f"(pmod({end[1]} - {start[1]} + 180, 360) - 180) * cos(radians({start[0]}))"
    )
    return expr(east_offset), expr(f"{end[0]} - {start[0]}")


def _normal_radius(latitude: str) -> str:
    """Build SQL for the prime vertical (east-west) radius of curvature."""
    return f"({_A} / sqrt(1 - {_F} * (2 - {_F}) * pow(sin(radians({latitude})), 2)))"


def _meridian_point(latitude: str) -> tuple[str, str]:
    """Build SQL for the distance from the polar axis and the height above the equatorial plane at a latitude."""
    normal_radius = _normal_radius(latitude)
    return (
        f"({normal_radius} * cos(radians({latitude})))",
        f"({normal_radius} * pow(1 - {_F}, 2) * sin(radians({latitude})))",
    )


def _chord_length_sql(start: Position, end: Position) -> str:
    """Build SQL for the chord length, the 3D Euclidean distance between two positions."""
    (radius1, height1), (radius2, height2) = _meridian_point(start[0]), _meridian_point(
        end[0]
    )
    return f"""sqrt(pow({radius2} - {radius1}, 2) + pow({height2} - {height1}, 2)
        + 4 * {radius1} * {radius2} * pow(sin(radians({end[1]} - {start[1]}) / 2), 2))"""


def _place_chord_length_sql(start: str, end: str) -> str:
    return (
        "sqrt("
        + " + ".join(f"pow({end}.{axis} - {start}.{axis}, 2)" for axis in "xyz")
        + ")"
    )


def _geodesic_sql(
    chord: str, start: Position, end: Position, exact_up_to_m: float
) -> str:
    """Build SQL that picks the cheapest of three distance methods that is accurate enough for the chord length."""
    # sinh matches the arc formula's asin below the fifth-order term and is defined even for the longest chords.
    short_range_sql = f"{_MEAN_DIAMETER} * sinh({chord} / {_MEAN_DIAMETER})"
    if exact_up_to_m <= SHORT_RANGE_M:
        return short_range_sql
    (_, height1), (_, height2) = _meridian_point(start[0]), _meridian_point(end[0])
    mid_latitude = f"({start[0]} + {end[0]}) / 2"
    curvature = f"((1 + {_SECOND_ECCENTRICITY2} * pow(chord.rise / chord.length, 2)) / {_normal_radius(mid_latitude)})"
    regional_sql = f"2 * asin(chord.length * {curvature} / 2) / {curvature}"
    long_range_sql = _let_binding_sql(
        "chord",
        f"if(chord.length > {REGIONAL_RANGE_M}D, {_vincenty_inverse_sql(start, end)}, {regional_sql})",
        length=chord,
        rise=f"{height2} - {height1}",
    )
    return (
        f"if({short_range_sql} > {SHORT_RANGE_M}D, {long_range_sql}, {short_range_sql})"
    )


def _let_binding_sql(name: str, body: str, **fields: str) -> str:
    """Build SQL that evaluates ``fields`` once and binds them in ``body`` as ``name.field``."""
    struct_args = ", ".join(f"'{field}', {value}" for field, value in fields.items())
    return f"transform(array(named_struct({struct_args})), {name} -> {body})[0]"


def _auxiliary_sphere_sql(delta_lon: str, body: str) -> str:
    """Bind the great-circle terms ``arc`` and ``line`` in ``body``, for endpoints ``delta_lon`` apart in longitude."""
    sin_azimuth = "ends.cos1 * ends.cos2 * arc.sin_lon / arc.sine"
    body_with_azimuth = _let_binding_sql(
        "line",
        body,
        angle="atan2(arc.sine, arc.cosine)",
        sin_azimuth=sin_azimuth,
        cos2_azimuth=f"1 - pow({sin_azimuth}, 2)",
        cos_middle=f"arc.cosine - 2 * ends.sin1 * ends.sin2 / greatest(1 - pow({sin_azimuth}, 2), 1e-16)",
    )
    return _let_binding_sql(
        "arc",
        body_with_azimuth,
        sin_lon=f"sin({delta_lon})",
        sine=f"""sqrt(pow(ends.cos2 * sin({delta_lon}), 2)
            + pow(ends.cos1 * ends.sin2 - ends.sin1 * ends.cos2 * cos({delta_lon}), 2))""",
        cosine=f"ends.sin1 * ends.sin2 + ends.cos1 * ends.cos2 * cos({delta_lon})",
    )


def _vincenty_inverse_sql(start: Position, end: Position) -> str:
    """Build SQL for the geodesic distance using Vincenty's inverse method (1975).

    Fixed-point iteration for the longitude on the auxiliary sphere does not converge for nearly antipodal points,
    so those use bisection instead. Exactly opposite latitudes are first perturbed by 6 mm.
    """
    c = f"({_F} / 16 * line.cos2_azimuth * (4 + {_F} * (4 - 3 * line.cos2_azimuth)))"
    fixed_point_step = _auxiliary_sphere_sql(
        "guess",
        f"""ends.apart + (1 - {c}) * {_F} * line.sin_azimuth * (line.angle + {c} * arc.sine
            * (line.cos_middle + {c} * arc.cosine * (2 * pow(line.cos_middle, 2) - 1)))""",
    )
    bisection_step = (
        f"least(pi(), guess + signum(next.guess - guess) * {_F} * pi() / pow(2, step))"
    )
    iteration_step = _let_binding_sql(
        "next",
        f"if(ends.opposite, {bisection_step}, next.guess)",
        guess=fixed_point_step,
    )

    u2 = f"(line.cos2_azimuth * {_SECOND_ECCENTRICITY2})"
    distance = _let_binding_sql(
        "series",
        f"""{_B} * series.a * (line.angle - series.b * arc.sine * (line.cos_middle + series.b / 4
            * (arc.cosine * (2 * pow(line.cos_middle, 2) - 1) - series.b / 6 * line.cos_middle
            * (4 * pow(arc.sine, 2) - 3) * (4 * pow(line.cos_middle, 2) - 3))))""",
        a=f"1 + {u2} / 16384 * (4096 + {u2} * (-768 + {u2} * (320 - 175 * {u2})))",
        b=f"{u2} / 1024 * (256 + {u2} * (-128 + {u2} * (74 - 47 * {u2})))",
    )

    delta_lon_deg = f"(180 - abs(180 - abs({end[1]} - {start[1]})))"
    needs_perturbation = f"{delta_lon_deg} > 179 and abs({start[0]} + {end[0]}) < 5e-8"
    end_latitude = f"if({needs_perturbation}, if({start[0]} > 0, 5e-8, -5e-8) - {start[0]}, {end[0]})"
    reduced_lat1, reduced_lat2 = (
        f"atan((1 - {_F}) * tan(radians({lat})))" for lat in (start[0], end_latitude)
    )
    return _let_binding_sql(
        "ends",
        f"""aggregate(sequence(1, if(ends.opposite, 48, 4)), ends.apart, (guess, step) -> {iteration_step},
            guess -> {_auxiliary_sphere_sql("guess", distance)})""",
        apart=f"radians({delta_lon_deg})",
        opposite=f"{delta_lon_deg} > 120",
        sin1=f"sin({reduced_lat1})",
        cos1=f"cos({reduced_lat1})",
        sin2=f"sin({reduced_lat2})",
        cos2=f"cos({reduced_lat2})",
    )
