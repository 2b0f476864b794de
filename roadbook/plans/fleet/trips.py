"""Sessionize each device's GPS fixes into trips, splitting on gaps of more than ten minutes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    struct,
    try_divide,
    when,
)

from roadbook.functions.geodesy import (
    POSITION_COLUMNS,
    distance_m,
    position_from_struct,
)
from roadbook.functions.places import has_gps_fix, grid_cell_columns
from roadbook.functions.times import MINUTE, micros, micros_between, seconds_between
from roadbook.functions.values import has_valid_speed, valid_speed_or_null, all_not_null
from roadbook.jobs import job
from roadbook.operators.dedupe import build_device_series
from roadbook.operators.scans import next_row
from roadbook.operators.sessions import merge_spans
from roadbook.sources.tables import read_table

MAX_TRIP_GAP = 10 * MINUTE


def summarise_trips(fixes: DataFrame, max_gap: timedelta = MAX_TRIP_GAP) -> DataFrame:
    """Return one row per trip, numbered from 1 per device, with its time range, distance and mean speed."""
    trip_continues = micros_between("event_time", "after.event_time") <= micros(max_gap)
    trips = (
        build_device_series(fixes.where(has_gps_fix()), *POSITION_COLUMNS, "speed")
        .scan(after=next_row("event_time", *POSITION_COLUMNS))
        .runs(
            ends=~trip_continues,
            start_time=(F.min, "event_time"),
            end_time=(F.max, "event_time"),
            n_fixes=(F.sum, lit(1)),
            distance_km=(
                F.sum,
                when(
                    trip_continues,
                    distance_m(POSITION_COLUMNS, position_from_struct("after")) / 1000,
                ).otherwise(0.0),
            ),
            speed_sum=(F.sum, valid_speed_or_null()),
            n_speeds=(F.sum, has_valid_speed().cast("int")),
        )
    )
    with_mean_speed = trips.withColumn(
        "mean_speed", try_divide("speed_sum", "n_speeds")
    ).drop("speed_sum", "n_speeds")
    return with_mean_speed.withColumnRenamed("run_no", "trip_no")


def count_origin_destination_flows(
    fixes: DataFrame, cells_per_degree: int = 100, max_gap: timedelta = MAX_TRIP_GAP
) -> DataFrame:
    """Count trips with more than one fix by origin and destination grid cell.

    Only a trip's first and last fix are needed, so the input is neither sorted nor deduplicated.
    """
    lat, lon = grid_cell_columns(cells_per_degree).values()
    event_time = col("event_time")
    endpoint = struct("event_time", "id", lat.alias("lat"), lon.alias("lon"))
    valid_fixes = fixes.where(
        all_not_null("id", "device_id", "event_time") & has_gps_fix()
    )
    spans = valid_fixes.withColumns(
        {
            "start_time": event_time,
            "end_time": event_time,
            "from": endpoint,
            "to": endpoint,
        }
    )
    trips = merge_spans(
        spans,
        "device_id",
        max_gap,
        F.min("from").alias("from"),
        F.max("to").alias("to"),
    )
    cell_cols = (
        col(f"{end}.{axis}").alias(f"{end}_{axis}")
        for end in ("from", "to")
        for axis in ("lat", "lon")
    )
    return (
        trips.where(col("from.id") != col("to.id"))
        .groupBy(*cell_cols)
        .agg(
            count("*").alias("n_trips"),
            count_distinct("device_id").alias("n_devices"),
            avg(seconds_between("start_time", "end_time")).alias("mean_duration_s"),
        )
    )


@job
def device_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all trips for each device."""
    return summarise_trips(read_table(spark, data_dir, "gps_data"))


@job
def trip_origin_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip origin-destination matrix on a grid of about 1 km, for city planning."""
    return count_origin_destination_flows(read_table(spark, data_dir, "gps_data"))
