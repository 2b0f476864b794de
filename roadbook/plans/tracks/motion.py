"""Time gaps, summaries, position spikes, stops and harsh manoeuvres, computed from track points in recorded order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, when

from roadbook.functions.geodesy import (
    POSITION_COLUMNS,
    distance_m,
    position_from_struct,
)
from roadbook.functions.places import on_globe
from roadbook.functions.times import seconds_between
from roadbook.functions.values import (
    KMH_PER_MS,
    finite,
    has_valid_speed,
    has_plausible_speed,
    valid_speed_or_null,
    all_not_null,
)
from roadbook.jobs import job
from roadbook.operators.scans import next_row, previous, previous_row, running_sum
from roadbook.operators.series import Series
from roadbook.sources.tables import read_table

MAX_REPLAY_PAUSE_S = 2.0
STATIONARY_KMH = 2.0
MAX_PLAUSIBLE_KMH = 300.0
# 0.3 g.
HARSH_ACCELERATION_MS2 = 2.941995


def build_track_series(points: DataFrame, *columns: Column | str) -> Series:
    """Build a series of the given columns, keyed by ``track_id`` and ordered by ``point_no``."""
    return Series.of(
        points.select("track_id", "point_no", *columns), ["track_id"], ["point_no"]
    )


def compute_point_gaps(
    points: DataFrame, max_pause_s: float = MAX_REPLAY_PAUSE_S
) -> Series:
    """Compute ``gap_s``, the time to the next point, and ``pause_s``, that gap capped at ``max_pause_s``."""
    gap = seconds_between("point_time", "after.point_time")
    return (
        build_track_series(points, "point_time")
        .scan(after=next_row("point_time"))
        .with_columns(
            gap_s=gap, pause_s=when(gap > max_pause_s, max_pause_s).otherwise(gap)
        )
    )


def schedule_replay(points: DataFrame) -> DataFrame:
    """Compute each point's replay offset in seconds from the start of its track. Negative gaps count as zero."""
    pause = greatest("pause_s", lit(0.0)).cast("decimal(9, 6)")
    cumulative_pauses = (
        compute_point_gaps(points).scan(paused_s=running_sum(pause)).rows
    )
    return cumulative_pauses.select(
        "track_id", "point_no", (col("paused_s") - pause).cast("double").alias("due_s")
    )


def summarise_tracks(points: DataFrame) -> DataFrame:
    """Aggregate to one row per track. Distance skips invalid coordinates, and climb skips missing elevations."""
    position = when(on_globe(), struct("latitude", "longitude")).alias("place")
    steps = build_track_series(
        points,
        "point_time",
        position,
        finite("elevation").alias("height"),
        "speed",
        "step_km",
    )
    steps = steps.scan(
        last_place=previous("place"), last_height=previous("height")
    ).with_columns(
        step_m=distance_m(
            position_from_struct("last_place"), position_from_struct("place")
        ),
        rise_m=greatest(col("height") - col("last_height"), lit(0.0)),
    )
    return steps.rows.groupBy("track_id").agg(
        count("*").alias("n_points"),
        F.min("point_time").alias("start_time"),
        F.max("point_time").alias("end_time"),
        coalesce(F.sum("step_m") / 1000, lit(0.0)).alias("path_km"),
        F.sum(finite("step_km")).alias("recorded_km"),
        F.max(valid_speed_or_null()).alias("max_speed"),
        F.sum("rise_m").alias("climb_m"),
    )


def find_position_jumps(
    points: DataFrame, max_speed_kmh: float = MAX_PLAUSIBLE_KMH
) -> DataFrame:
    """Find points whose incoming and outgoing speeds, derived from position and time, both exceed ``max_speed_kmh``."""
    valid_points = points.where(all_not_null("point_time") & on_globe())
    elapsed_s = seconds_between("before.point_time", "point_time")
    speed = when(
        elapsed_s > 0,
        distance_m(position_from_struct("before"), POSITION_COLUMNS)
        / elapsed_s
        * KMH_PER_MS,
    )
    return (
        build_track_series(valid_points, "point_time", *POSITION_COLUMNS)
        .scan(before=previous_row("point_no", "point_time", *POSITION_COLUMNS))
        .with_columns(speed_in=speed)
        .narrow_to(col("speed_in") > max_speed_kmh)
        .scan(after=next_row("before", "speed_in"))
        .rows.where(col("after.before.point_no") == col("point_no"))
        .select(
            "track_id", "point_no", "speed_in", col("after.speed_in").alias("speed_out")
        )
    )


def find_stops(
    points: DataFrame,
    stationary_kmh: float = STATIONARY_KMH,
    min_duration_s: float = 30.0,
) -> DataFrame:
    """Find runs of consecutive points below ``stationary_kmh`` that last at least ``min_duration_s``."""
    valid_points = points.where(all_not_null("point_time") & has_valid_speed())
    is_moving = col("speed") >= stationary_kmh
    stationary_runs = build_track_series(
        valid_points, "point_time", "speed", *POSITION_COLUMNS
    ).runs(
        ends=is_moving,
        among=~is_moving,
        first=(F.min, struct("point_no", "point_time", *POSITION_COLUMNS)),
        last=(F.max, struct("point_no", "point_time")),
        n_points=(F.sum, lit(1)),
    )
    return stationary_runs.select(
        "track_id",
        col("first.point_no").alias("first_point_no"),
        col("last.point_no").alias("last_point_no"),
        "n_points",
        col("first.point_time").alias("started_at"),
        seconds_between("first.point_time", "last.point_time").alias("duration_s"),
        *position_from_struct("first"),
    ).where(col("duration_s") >= min_duration_s)


def compute_accelerations(
    points: DataFrame, longest_step_s: float, keep: Sequence[str] = ()
) -> Series:
    """Return points with a plausible speed, adding the previous point (``before``) and the ``acceleration`` since it.

    Acceleration is in m/s^2, and null where the time delta is zero, negative or greater than ``longest_step_s``.
    """
    valid_points = points.where(all_not_null("point_time") & has_plausible_speed())
    elapsed_s = seconds_between("before.point_time", "point_time")
    speed_delta = (col("speed") - col("before.speed")) / KMH_PER_MS
    return (
        build_track_series(valid_points, "point_time", "speed", *keep)
        .scan(before=previous_row("point_no", "point_time", "speed"))
        .with_columns(
            acceleration=when(
                (elapsed_s > 0) & (elapsed_s <= longest_step_s), speed_delta / elapsed_s
            )
        )
    )


def find_harsh_manoeuvres(
    points: DataFrame, threshold_ms2: float = HARSH_ACCELERATION_MS2
) -> DataFrame:
    """Return one row per run of consecutive harsh acceleration steps or consecutive harsh braking steps."""
    acceleration = col("acceleration")
    kind = when(acceleration >= threshold_ms2, "acceleration").when(
        acceleration <= -threshold_ms2, "braking"
    )
    run_continues = (col("after.kind") == col("kind")) & (
        col("after.before.point_no") == col("point_no")
    )
    manoeuvres = (
        compute_accelerations(points, longest_step_s=5)
        .with_columns(kind=kind)
        .narrow_to(all_not_null("kind"))
        .scan(after=next_row("kind", "before"))
        .runs(
            ends=~run_continues,
            alike=["kind"],
            entry=(F.min, "before"),
            last_point_no=(F.max, "point_no"),
            peak_ms2=(F.max, F.abs(acceleration)),
        )
    )
    first_point_no = col("entry.point_no")
    started_at = col("entry.point_time")
    return manoeuvres.withColumns(
        {"first_point_no": first_point_no, "started_at": started_at}
    ).select(
        "track_id", "first_point_no", "last_point_no", "kind", "started_at", "peak_ms2"
    )


@job
def next_point_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each track point to the next, and the replay pause, capped at two seconds."""
    gaps = compute_point_gaps(read_table(spark, data_dir, "track_points"))
    return gaps.rows.select("track_id", "point_no", "gap_s", "pause_s")


@job
def track_replay_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's time offset in a replay of its ride, with long pauses capped."""
    return schedule_replay(read_table(spark, data_dir, "track_points"))


@job
def track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ride's point count, time span, distance, maximum speed and elevation gain."""
    return summarise_tracks(read_table(spark, data_dir, "track_points"))


@job
def track_position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find position spikes: points whose incoming and outgoing speeds both exceed 300 km/h."""
    return find_position_jumps(read_table(spark, data_dir, "track_points"))


@job
def track_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops where a rider was stationary for at least 30 seconds."""
    return find_stops(read_table(spark, data_dir, "track_points"))


@job
def harsh_manoeuvres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find braking and acceleration events of 0.3 g or more."""
    return find_harsh_manoeuvres(read_table(spark, data_dir, "track_points"))
