"""Detect manoeuvres: turns, U-turns, loops and slaloms from track geometry, and emergency stops from speed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    pmod,
    struct,
    when,
)

from roadbook.functions.geodesy import (
    POSITION_COLUMNS,
    planar_distance_m,
    heading_deg,
    position_from_struct,
)
from roadbook.functions.places import on_globe
from roadbook.functions.times import seconds_between
from roadbook.functions.values import KMH_PER_MS, has_plausible_speed, all_not_null
from roadbook.jobs import job
from roadbook.operators.scans import next_row, previous_row, running_sum
from roadbook.operators.series import Series
from roadbook.plans.tracks.motion import (
    HARSH_ACCELERATION_MS2,
    MAX_PLAUSIBLE_KMH,
    STATIONARY_KMH,
    build_track_series,
    compute_accelerations,
)
from roadbook.sources.tables import read_table

# Over shorter distances, headings are dominated by GPS noise.
WAYPOINT_SPACING_M = 12.0
# Longer legs are treated as recording gaps, where the path is unknown.
MAX_LEG_M = 150.0

# Assumed step duration when a timestamp is missing.
_UNTIMED_STEP_S = 5.0
_BEND_DEG = 15.0
_TURN_DEG = 50.0
_U_TURN_DEG = 145.0
_LOOP_DEG = 270.0
_SLALOM_REVERSALS = 3
_SLALOM_SWING_DEG = 30.0
_BRAKING_MS2 = 1.0
_MIN_INITIAL_SPEED_KMH = 25.0
_STOPPED_KMH = 5.0


def extract_waypoints(points: DataFrame) -> Series:
    """Remove GPS spikes and stationary jitter, then downsample each track to about one point every twelve metres.

    Each waypoint has ``odometer_m``, its neighbours ``before`` and ``after``, ``leg_m`` (distance from the previous
    waypoint) and ``bend_deg`` (heading change, positive to the right). The last two are null at a recording gap.
    """
    valid_points = points.where(on_globe())
    step_m = col("step_m")
    odometer_m = col("odometer_m")
    step_s = F.abs(seconds_between("earlier.point_time", "point_time"))
    step_s = greatest(coalesce(step_s, lit(_UNTIMED_STEP_S)), lit(1.0))
    is_noise = (col("speed") < STATIONARY_KMH) | (
        step_m / step_s * KMH_PER_MS > MAX_PLAUSIBLE_KMH
    )
    downsampled = (
        build_track_series(
            valid_points,
            "point_time",
            when(has_plausible_speed(), col("speed")).alias("speed"),
            *POSITION_COLUMNS,
        )
        .scan(earlier=previous_row("point_time", *POSITION_COLUMNS))
        .with_columns(
            step_m=coalesce(
                planar_distance_m(position_from_struct("earlier"), POSITION_COLUMNS),
                lit(WAYPOINT_SPACING_M),
            )
        )
        .where(~is_noise.eqNullSafe(True))
        .scan(odometer_m=running_sum(step_m))
        .where(
            floor(odometer_m / WAYPOINT_SPACING_M)
            > floor((odometer_m - step_m) / WAYPOINT_SPACING_M)
        )
    )

    point_cols = ("point_no", "point_time", "speed", "odometer_m", *POSITION_COLUMNS)
    leg_in = (position_from_struct("before"), POSITION_COLUMNS)
    leg_out = (POSITION_COLUMNS, position_from_struct("after"))
    leg_in_m = planar_distance_m(*leg_in)
    leg_out_m = planar_distance_m(*leg_out)
    bend_deg = pmod(heading_deg(*leg_out) - heading_deg(*leg_in) + 180, lit(360)) - 180
    return (
        downsampled.select(*point_cols)
        .scan(before=previous_row(*point_cols), after=next_row(*point_cols))
        .with_columns(
            leg_m=when(leg_in_m <= MAX_LEG_M, leg_in_m),
            bend_deg=when(greatest(leg_in_m, leg_out_m) <= MAX_LEG_M, bend_deg),
        )
    )


def find_bends(waypoints: Series) -> DataFrame:
    """Detect turns, U-turns, loops and slaloms in `extract_waypoints` output, locating each at its sharpest point."""
    bend_deg = col("bend_deg")
    # Allow one straight waypoint between two bends of the same manoeuvre, e.g. between the swings of a slalom.
    continues_run = (
        col("after.point_no") >= col("next_bend.before.point_no")
    ).eqNullSafe(True)
    # Assign the leg between consecutive bends to the second bend to avoid double counting.
    shares_leg = (col("point_no") == col("next_bend.before.point_no")).eqNullSafe(True)
    leg_out_s = when(shares_leg, 0).otherwise(
        _non_negative_duration_s("point_time", "after.point_time")
    )
    curves = (
        waypoints.narrow_to(F.abs(bend_deg) >= _BEND_DEG)
        .scan(next_bend=next_row("before", "bend_deg"))
        .runs(
            ends=~continues_run,
            entry=(F.min, "before"),
            exit=(F.max, "after"),
            place=(F.max, struct(F.abs(bend_deg), *POSITION_COLUMNS)),
            duration_s=(
                F.sum,
                _non_negative_duration_s("before.point_time", "point_time") + leg_out_s,
            ),
            turn_deg=(F.sum, bend_deg),
            steered_deg=(F.sum, F.abs(bend_deg)),
            n_reversals=(
                F.sum,
                (continues_run & (bend_deg * col("next_bend.bend_deg") < 0)).cast(
                    "int"
                ),
            ),
        )
    )
    abs_turn_deg = F.abs("turn_deg")
    n_reversals = col("n_reversals")
    is_slalom = (n_reversals >= _SLALOM_REVERSALS) & (
        col("steered_deg") - abs_turn_deg >= _SLALOM_SWING_DEG * (n_reversals + 1)
    )
    manoeuvre_type = (
        when(abs_turn_deg >= _LOOP_DEG, "loop")
        .when(abs_turn_deg >= _U_TURN_DEG, "u_turn")
        .when(is_slalom, "slalom")
        .when(col("turn_deg") >= _TURN_DEG, "right_turn")
        .when(col("turn_deg") <= -_TURN_DEG, "left_turn")
    )
    return _runs_to_manoeuvres(
        curves.withColumn("manoeuvre", manoeuvre_type).where(all_not_null("manoeuvre"))
    )


def find_emergency_stops(points: DataFrame) -> DataFrame:
    """Detect continuous braking from riding speed to a stop with harsh mean deceleration, located at its end point."""
    is_braking = (col("acceleration") <= -_BRAKING_MS2).eqNullSafe(True)
    braking_runs = compute_accelerations(
        points, longest_step_s=5, keep=POSITION_COLUMNS
    ).runs(
        ends=~is_braking,
        among=is_braking,
        entry=(F.min, "before"),
        exit=(F.max, struct("point_no", "point_time", "speed", *POSITION_COLUMNS)),
    )
    speed_drop_ms = (col("entry.speed") - col("exit.speed")) / KMH_PER_MS
    stops = braking_runs.withColumn(
        "duration_s", seconds_between("entry.point_time", "exit.point_time")
    ).where(
        (col("entry.speed") >= _MIN_INITIAL_SPEED_KMH)
        & (col("exit.speed") < _STOPPED_KMH)
        & (speed_drop_ms >= HARSH_ACCELERATION_MS2 * col("duration_s"))
    )
    manoeuvre_cols = {
        "manoeuvre": lit("emergency_stop"),
        "turn_deg": lit(0.0),
        "place": col("exit"),
    }
    return _runs_to_manoeuvres(stops.withColumns(manoeuvre_cols))


def _non_negative_duration_s(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, clamped to zero in case the clock was set back."""
    return greatest(seconds_between(start, end), lit(0))


def _runs_to_manoeuvres(runs: DataFrame) -> DataFrame:
    return runs.select(
        "track_id",
        col("entry.point_no").alias("first_point_no"),
        col("exit.point_no").alias("last_point_no"),
        "manoeuvre",
        col("entry.point_time").alias("started_at"),
        "duration_s",
        "turn_deg",
        col("entry.speed").alias("entry_speed"),
        col("exit.speed").alias("exit_speed"),
        *position_from_struct("place"),
    )


def detect_manoeuvres(points: DataFrame) -> DataFrame:
    """Return one row per manoeuvre in each track, omitting normal riding and stationary periods."""
    return find_bends(
        extract_waypoints(points.where(all_not_null("point_time")))
    ).unionByName(find_emergency_stops(points))


@job
def manoeuvre_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the turns, U-turns, loops, slaloms and emergency stops in every training ride."""
    return detect_manoeuvres(read_table(spark, data_dir, "track_points"))
