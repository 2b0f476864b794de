"""Track resampling, simplification and smoothing."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from roadbook.functions.geodesy import POSITION_COLUMNS
from roadbook.functions.places import on_globe
from roadbook.functions.times import MINUTE, SECOND, micros
from roadbook.functions.values import floor_div, all_not_null
from roadbook.jobs import job
from roadbook.operators.kalman import KalmanFilter
from roadbook.operators.scans import next_row, previous_row
from roadbook.operators.series import Series
from roadbook.operators.simplify import simplify
from roadbook.sources.tables import read_table


def build_time_ordered_series(points: DataFrame) -> Series:
    """Order each track's valid points by time and deduplicate by timestamp, keeping the first recorded."""
    valid_points = points.where(all_not_null("point_time") & on_globe()).select(
        "track_id", "point_no", "point_time", *POSITION_COLUMNS
    )
    return (
        Series.of(valid_points, ["track_id"], ["point_time", "point_no"])
        .scan(before=previous_row("point_time"))
        .where(~col("before.point_time").eqNullSafe(col("point_time")))
    )


def resample(
    points: DataFrame, interval: timedelta = 10 * SECOND, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Interpolate positions at multiples of ``interval`` since the epoch. Gaps over ``max_gap`` are not filled."""
    step = micros(interval)
    start = unix_micros("point_time")
    end = unix_micros("after.point_time")
    # Each point generates the grid timestamps from its own time (inclusive) to the next point's (exclusive).
    inclusive_end = when(end - start <= micros(max_gap), end - 1).otherwise(start)
    first_index = floor_div(start + (step - 1), step)
    last_index = floor_div(inclusive_end, step)
    samples = (
        build_time_ordered_series(points)
        .scan(after=next_row("point_time", *POSITION_COLUMNS))
        .rows.where(first_index <= last_index)
        .withColumn(
            "instant",
            explode(sequence(first_index * step, last_index * step, lit(step))),
        )
    )
    is_interpolated = col("instant") != start
    fraction = (col("instant") - start) / (end - start)
    position = (
        when(is_interpolated, col(axis) + fraction * (col(f"after.{axis}") - col(axis)))
        .otherwise(col(axis))
        .alias(axis)
        for axis in POSITION_COLUMNS
    )
    grid_time = timestamp_micros("instant").alias("grid_time")
    return samples.select(
        "track_id", grid_time, *position, is_interpolated.alias("interpolated")
    )


def smooth(
    points: DataFrame, kalman_filter: KalmanFilter = KalmanFilter()
) -> DataFrame:
    """Return each point's Kalman-filtered position, using only that point and earlier ones."""
    return kalman_filter.smooth(
        build_time_ordered_series(points), keep=["track_id", "point_no"]
    )


@job
def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to a common ten-second time grid for replay and comparison."""
    return resample(read_table(spark, data_dir, "track_points"))


@job
def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track's polyline with a tolerance of ten metres."""
    return simplify(
        read_table(spark, data_dir, "track_points").where(on_globe()), tolerance_m=10.0
    )


@job
def track_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter GPS receiver noise out of the recorded positions."""
    return smooth(read_table(spark, data_dir, "track_points"))
