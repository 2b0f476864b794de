"""Join stored weather readings to position fixes and incidents, and measure air quality exposure."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
)

from roadbook.functions.times import DAY, MINUTE, micros, micros_between
from roadbook.functions.values import floor_div, all_not_null
from roadbook.jobs import job
from roadbook.operators.asof import asof_join
from roadbook.operators.scans import next_row
from roadbook.operators.series import Series
from roadbook.operators.sizing import ready_to_sample
from roadbook.plans.incidents.lifecycle import get_first_reports, is_incident_report
from roadbook.sources.tables import read_table

MAX_READING_AGE = 10 * MINUTE
WEATHER_COLS = (
    "temperature",
    "weather_condition",
    "wind_speed",
    "humidity",
    "air_quality_index",
)

_TICK_KEYS = ("device_id", "event_time")


def with_recent_weather(
    events: DataFrame,
    weather: DataFrame,
    reading: Column,
    identity: Sequence[str] = ("id",),
    max_age: timedelta = MAX_READING_AGE,
) -> DataFrame:
    """As-of join the device's latest ``weather_time`` and ``reading``; both are null if older than ``max_age``.

    Events are deduplicated. Ties between readings with the same device and timestamp resolve to the greatest value.
    """
    reading_struct = struct(
        col("event_time").alias("weather_time"), reading.alias("reading")
    )
    readings = weather.where(all_not_null(*_TICK_KEYS)).select(
        *_TICK_KEYS, reading_struct.alias("latest")
    )
    is_recent = micros_between("latest.weather_time", "event_time") <= micros(max_age)
    return (
        asof_join(
            events, readings, ["device_id"], "event_time", identity, has_copies=True
        )
        .withColumn("latest", when(is_recent, col("latest")))
        .select(*events.columns, "latest.*")
    )


def attach_weather(fixes: DataFrame, weather: DataFrame) -> DataFrame:
    """Enrich each fix with its device's recent weather reading; timestamp ties resolve to the greatest reading."""
    enriched = with_recent_weather(
        fixes.where(all_not_null("id")).select("id", *_TICK_KEYS),
        weather,
        struct(*WEATHER_COLS),
    )
    return enriched.select("id", *_TICK_KEYS, "weather_time", "reading.*")


def compute_incident_rates(
    reports: DataFrame, fixes: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute incidents per 1,000 fixes by weather condition; a null condition means there was no recent reading."""
    incidents = get_first_reports(
        reports.where(is_incident_report() & all_not_null("device_id")), "device_id"
    )
    events = (
        fixes.where(all_not_null("id", *_TICK_KEYS))
        .select("id", *_TICK_KEYS, lit(False).alias("is_incident"))
        .unionByName(
            ready_to_sample(
                incidents.select("id", *_TICK_KEYS, lit(True).alias("is_incident"))
            )
        )
    )
    conditions = (
        weather.where(all_not_null("weather_condition"))
        .groupBy(*_TICK_KEYS)
        .agg(F.min("weather_condition").alias("least"))
    )
    return (
        with_recent_weather(
            events,
            ready_to_sample(conditions),
            col("least"),
            identity=("is_incident", "id"),
        )
        .groupBy(col("reading").alias("weather_condition"))
        .agg(
            count_if(~col("is_incident")).alias("n_fixes"),
            count_if("is_incident").alias("n_incidents"),
        )
        .withColumn(
            "per_1000_fixes", try_divide(1000.0 * col("n_incidents"), "n_fixes")
        )
    )


def measure_exposure(
    weather: DataFrame, max_age: timedelta = MAX_READING_AGE
) -> DataFrame:
    """Sum exposure in seconds per device, date and air quality index.

    A reading is valid until the next one, for at most ``max_age``. Among readings with the same timestamp,
    the worst sorts last, so the others have zero duration.
    """
    order_cols = ["event_time", "air_quality_index"]
    readings = weather.select("device_id", *order_cols).dropna()
    intervals = Series.of(readings, ["device_id"], order_cols, has_copies=True).scan(
        after=next_row("event_time")
    )
    start = unix_micros("event_time")
    end = least(unix_micros("after.event_time"), start + micros(max_age))
    days = sequence(floor_div(start, micros(DAY)), floor_div(end - 1, micros(DAY)))
    day_start = col("day") * micros(DAY)
    return (
        intervals.rows.where(end > start)
        .withColumn("day", explode(days))
        .withColumn("exposure_date", date_from_unix_date(col("day").cast("int")))
        .groupBy("device_id", "exposure_date", "air_quality_index")
        .agg(
            (
                F.sum(least(end, day_start + micros(DAY)) - greatest(start, day_start))
                / 1e6
            ).alias("exposure_s")
        )
    )


@job
def gps_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each position fix with its device's latest weather reading from the preceding ten minutes."""
    return attach_weather(
        read_table(spark, data_dir, "gps_data"),
        read_table(spark, data_dir, "weather_data"),
    )


@job
def incident_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidents per thousand position fixes for each weather condition."""
    return compute_incident_rates(
        read_table(spark, data_dir, "emergency_data"),
        read_table(spark, data_dir, "gps_data"),
        read_table(spark, data_dir, "weather_data"),
    )


@job
def air_quality_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rider's daily exposure time by air quality index."""
    return measure_exposure(read_table(spark, data_dir, "weather_data"))
