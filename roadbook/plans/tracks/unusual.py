"""Anomaly detection that flags rides for instructor review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from roadbook.functions.geodesy import (
    POSITION_COLUMNS,
    planar_distance_m,
    position_from_struct,
)
from roadbook.functions.places import grid_cell_columns, on_globe
from roadbook.functions.times import seconds_between
from roadbook.functions.values import (
    KMH_PER_MS,
    has_plausible_speed,
    is_finite,
    all_not_null,
)
from roadbook.jobs import job
from roadbook.operators.scans import aggregate_over_key, previous_row
from roadbook.operators.series import Series
from roadbook.plans.tracks.motion import (
    HARSH_ACCELERATION_MS2,
    MAX_PLAUSIBLE_KMH,
    STATIONARY_KMH,
    build_track_series,
)
from roadbook.sources.tables import read_table
from roadbook.workspace import materialize

CELLS_PER_DEGREE = 500
ANOMALY_SCORE_THRESHOLD = 3.5

# Maps each anomaly signal to the minimum scale used to standardise it. Without this floor, a fleet with
# near-zero variance would give the smallest deviation an extreme score.
ANOMALY_SIGNALS = {
    "lone_route": 0.1,
    "odd_speed": 1.0,
    "harsh_riding": 0.01,
    "sensor_faults": 0.02,
}
# The distance from the median to the 90th percentile of a normal distribution, in standard deviations.
_P90_Z_SCORE = 1.2816


def score_ride_anomalies(points: DataFrame) -> DataFrame:
    """Compute each track's anomaly signals, overall ``score`` and strongest signal (``main_sign``).

    The score is the Euclidean norm of the signals' robust z-scores, with negative z-scores clipped to zero.

    - ``lone_route``: the fraction of its grid cells that no other track visits.
    - ``odd_speed``: how far its speed differs from that of the other tracks in the same cells, in km/h.
    - ``harsh_riding``: the fraction of its steps with acceleration or braking of 0.3 g or more.
    - ``sensor_faults``: the fraction of its points with a missing or implausible time, position, elevation or speed.
    """
    signals = materialize(
        _compute_within_track_signals(points).join(
            _compute_cross_track_signals(points), "track_id", "left"
        )
    )
    baselines = signals.agg(
        *(percentile_approx(signal, [0.5, 0.9]) for signal in ANOMALY_SIGNALS)
    ).first()

    z_scores = {}
    for (signal, min_scale), percentiles in zip(ANOMALY_SIGNALS.items(), baselines):
        median, p90 = percentiles or (0.0, 0.0)
        scale = max((p90 - median) / _P90_Z_SCORE, min_scale)
        z_scores[signal] = greatest((col(signal) - median) / scale, lit(0.0))
    labelled_scores = (
        struct(z.alias("excess"), lit(signal).alias("sign"))
        for signal, z in z_scores.items()
    )
    score = sqrt(sum(z**2 for z in z_scores.values()))
    return signals.select(
        "track_id",
        "device_id",
        "n_points",
        *ANOMALY_SIGNALS,
        score.alias("score"),
        when(score > 0, greatest(*labelled_scores)["sign"]).alias("main_sign"),
        (score >= ANOMALY_SCORE_THRESHOLD).alias("is_unusual"),
    )


def _compute_within_track_signals(points: DataFrame) -> DataFrame:
    """Compute ``harsh_riding`` and ``sensor_faults`` from each track's own points."""
    speed = when(has_plausible_speed(), col("speed")).alias("speed")
    steps = build_track_series(
        points, "device_id", "point_time", *POSITION_COLUMNS, "elevation", speed
    )
    steps = steps.scan(
        before=previous_row("point_time", "speed", *POSITION_COLUMNS)
    ).rows

    elapsed_s = seconds_between("before.point_time", "point_time")
    is_jump = (
        planar_distance_m(position_from_struct("before"), POSITION_COLUMNS) * KMH_PER_MS
        > MAX_PLAUSIBLE_KMH * elapsed_s
    )
    is_complete = (
        all_not_null("point_time", "speed", "elevation")
        & is_finite("elevation")
        & on_globe()
    )
    is_faulty = ~is_complete | is_jump.eqNullSafe(True)
    is_harsh = (
        F.abs(col("speed") - col("before.speed")) / KMH_PER_MS
        >= HARSH_ACCELERATION_MS2 * elapsed_s
    )
    return steps.groupBy("track_id").agg(
        F.min("device_id").alias("device_id"),
        count("*").alias("n_points"),
        avg(when(elapsed_s > 0, is_harsh.cast("double"))).alias("harsh_riding"),
        avg(is_faulty.cast("double")).alias("sensor_faults"),
    )


def _compute_cross_track_signals(points: DataFrame) -> DataFrame:
    """Compute ``lone_route`` and ``odd_speed`` by comparing each track with the others in the same grid cells."""
    moving_speed = when(
        has_plausible_speed() & (col("speed") >= STATIONARY_KMH), col("speed")
    )
    track_cell_speeds = (
        points.where(on_globe())
        .withColumns(grid_cell_columns(CELLS_PER_DEGREE))
        .groupBy("cell_lat", "cell_lon", "track_id")
        .agg(avg(moving_speed).alias("speed"))
    )
    with_cell_stats = Series.of(
        track_cell_speeds, ["cell_lat", "cell_lon"], ["track_id"], costly=True
    ).scan(
        n_tracks=aggregate_over_key(F.sum, lit(1)),
        n_speeds=aggregate_over_key(F.sum, all_not_null("speed").cast("int")),
        speed_sum=aggregate_over_key(F.sum, "speed"),
    )
    other_tracks_avg_speed = try_divide(
        col("speed_sum") - col("speed"), col("n_speeds") - 1
    )
    return with_cell_stats.rows.groupBy("track_id").agg(
        avg((col("n_tracks") == 1).cast("double")).alias("lone_route"),
        F.abs(avg(col("speed") - other_tracks_avg_speed)).alias("odd_speed"),
    )


@job
def unusual_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ride by how far its route, speed and sensor data deviate from the fleet baseline."""
    return score_ride_anomalies(read_table(spark, data_dir, "track_points"))
