"""Detect geofence visits and compute zone occupancy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from roadbook.functions.geodesy import POSITION_COLUMNS, place
from roadbook.functions.places import on_globe
from roadbook.functions.times import (
    CLOCK_RESET_THRESHOLD,
    DAY,
    micros,
    micros_between,
    seconds_between,
    slot,
    utc_date,
)
from roadbook.functions.values import is_finite, all_not_null
from roadbook.jobs import job
from roadbook.operators.proximity import CircleIndex
from roadbook.operators.scans import (
    held,
    next_row,
    aggregate_over_key,
    previous,
    running_count,
    running_sum,
)
from roadbook.operators.series import Series
from roadbook.operators.sizing import ready_to_sample
from roadbook.plans.tracks.motion import build_track_series
from roadbook.sources.tables import read_table
from roadbook.workspace import materialize


def find_visits(points: DataFrame, geofences: DataFrame) -> DataFrame:
    """Return one row per visit: a run of consecutive track points inside a geofence.

    Only entry and exit points are shuffled a second time.
    """
    crossings = ready_to_sample(
        _join_points_to_fences(points, geofences).where(col("enters") | col("leaves"))
    )
    entry = when(col("enters"), struct("point_no", "place_no", "point_time"))
    visits = Series.of(crossings, ["track_id", "fence_id"], ["point_no"]).scan(
        entry=held(entry)
    )
    return visits.rows.where("leaves").select(
        "track_id",
        "fence_id",
        col("entry.point_no").alias("first_point_no"),
        col("point_no").alias("last_point_no"),
        (col("place_no") - col("entry.place_no") + 1).alias("n_points"),
        col("entry.point_time").alias("entered_at"),
        col("point_time").alias("left_at"),
    )


def measure_occupancy(points: DataFrame, geofences: DataFrame) -> DataFrame:
    """Compute visits started, total dwell time and peak concurrent riders per zone and date.

    A visit spans the earliest to the latest timestamp of its points and contributes to the dwell time and peak of
    every date it overlaps. A timestamp more than a year before the track's latest one in the zone indicates a clock
    reset and is treated as null. Visits with no timestamps are counted under a null date.
    """
    series = Series.of(
        ready_to_sample(_join_points_to_fences(points, geofences)),
        ["track_id", "fence_id"],
        ["point_no"],
    )
    valid_time = when(
        micros_between("point_time", "latest") <= micros(CLOCK_RESET_THRESHOLD),
        col("point_time"),
    )
    series = series.scan(latest=aggregate_over_key(F.max, "point_time"))
    visits = materialize(
        series.runs(
            ends=col("leaves"), begins=(F.min, valid_time), until=(F.max, valid_time)
        )
    )
    undated_counts = (
        visits.where(col("begins").isNull())
        .groupBy("fence_id")
        .agg(count("*").alias("n_visits"))
    )

    day = col("day")
    is_exit = col("leaves")
    first_day = slot("begins", DAY)
    midnight, next_midnight = (
        timestamp_micros((day + offset) * micros(DAY)) for offset in (0, 1)
    )
    start = greatest("begins", midnight)
    end = least("until", next_midnight)
    entry_exit_events = (
        visits.where(all_not_null("begins"))
        .withColumn("day", explode(sequence(first_day, slot("until", DAY))))
        .withColumn("leaves", explode(lit([False, True])))
        .withColumn("passed_at", when(is_exit, end).otherwise(start))
    )
    return (
        Series.of(
            entry_exit_events,
            ["fence_id", "day"],
            ["passed_at", "leaves", "track_id", "run_no"],
        )
        .scan(n_inside=running_sum(when(is_exit, -1).otherwise(1)))
        .rows.where(~is_exit)
        .groupBy("fence_id", utc_date("passed_at").alias("visit_date"))
        .agg(
            count_if(day == first_day).alias("n_visits"),
            F.sum(seconds_between(start, end)).alias("stayed_s"),
            F.max("n_inside").alias("peak_riders"),
        )
        .unionByName(undated_counts, allowMissingColumns=True)
    )


def _join_points_to_fences(points: DataFrame, geofences: DataFrame) -> DataFrame:
    """Join each point to the geofences containing it, using the previous and next points to flag entries and exits."""
    valid_geofences = geofences.where(
        on_globe() & is_finite("radius_km") & (col("radius_km") > 0)
    )
    radius_m = (col("radius_km") * 1000).alias("radius_m")
    spatial_index = CircleIndex(
        valid_geofences.select("fence_id", place().alias("place"), radius_m)
    )

    valid_points = points.where(on_globe())
    series = (
        build_track_series(valid_points, "point_time", *POSITION_COLUMNS)
        .with_columns(place=place())
        .scan(
            place_no=running_count(), before=previous("place"), after=next_row("place")
        )
    )
    return spatial_index.match(
        series.rows, ["track_id", "point_no"], valid_points.withColumn("place", place())
    ).select(
        "track_id",
        "circle.fence_id",
        "point_no",
        "place_no",
        "point_time",
        (~spatial_index.contains("before").eqNullSafe(True)).alias("enters"),
        (~spatial_index.contains("after.place").eqNullSafe(True)).alias("leaves"),
    )


@job
def geofence_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's geofence visits, with their entry and exit points."""
    return find_visits(
        read_table(spark, data_dir, "track_points"),
        read_table(spark, data_dir, "geofences"),
    )


@job
def zone_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily usage and peak occupancy per zone, for planning lessons and exams."""
    return measure_occupancy(
        read_table(spark, data_dir, "track_points"),
        read_table(spark, data_dir, "geofences"),
    )
