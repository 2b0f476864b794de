"""Detect devices that need maintenance: IDs shared by several units, and faulty clocks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from roadbook.functions.geodesy import (
    POSITION_COLUMNS,
    distance_m,
    position_from_struct,
)
from roadbook.functions.places import has_gps_fix
from roadbook.functions.times import (
    CLOCK_RESET_THRESHOLD,
    MINUTE,
    micros,
    micros_between,
    slot,
)
from roadbook.functions.values import all_not_null, with_columns_evaluated_once
from roadbook.jobs import job
from roadbook.operators.dedupe import build_device_series
from roadbook.operators.scans import previous_row
from roadbook.records import ALLOWED_LATENESS
from roadbook.sources.messages import with_sender
from roadbook.sources.tables import read_table

# Five kilometres in one minute implies a speed of 300 km/h.
JUMP_DISTANCE_M = 5000.0
MAX_JUMP_INTERVAL = MINUTE


def find_shared_ids(
    fixes: DataFrame, period: timedelta = 10 * MINUTE, max_outliers: int = 2
) -> DataFrame:
    """Find shared device IDs by counting jumps: consecutive GPS fixes at most a minute but more than 5 km apart.

    Any GPS receiver has occasional outliers, each causing two jumps. Units that share an ID in different locations
    jump on nearly every fix, so an ID is flagged if any ``period`` has more jumps than ``max_outliers`` can explain.
    """
    is_within_interval = micros_between("before.event_time", "event_time") <= micros(
        MAX_JUMP_INTERVAL
    )
    exceeds_distance = (
        distance_m(
            position_from_struct("before"),
            POSITION_COLUMNS,
            exact_up_to_m=JUMP_DISTANCE_M,
        )
        > JUMP_DISTANCE_M
    )
    return (
        build_device_series(fixes.where(has_gps_fix()), *POSITION_COLUMNS)
        .scan(before=previous_row("event_time", *POSITION_COLUMNS))
        .rows.where(is_within_interval & exceeds_distance)
        .groupBy("device_id", slot("event_time", period))
        .count()
        .groupBy("device_id")
        .agg(F.sum("count").alias("n_leaps"), F.max("count").alias("most_in_period"))
        .where(col("most_in_period") > 2 * max_outliers)
    )


def find_clock_faults(
    messages: DataFrame, tolerance: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Find devices that timestamped a message more than ``tolerance`` after its arrival, or over a year before it.

    A clock that is ahead by more than the watermark delay makes every other device's records late.
    """
    with_offsets = with_columns_evaluated_once(
        with_sender(messages), {"ahead": micros_between("appended_at", "event_time")}
    )
    clock_offset_us = col("ahead")
    is_ahead = clock_offset_us > micros(tolerance)
    is_reset = clock_offset_us < -micros(CLOCK_RESET_THRESHOLD)
    return (
        with_offsets.where(all_not_null("device_id", clock_offset_us))
        .groupBy("device_id")
        .agg(
            count("*").alias("n_messages"),
            count_if(is_ahead).alias("n_ahead"),
            count_if(is_reset).alias("n_reset"),
            (F.max(when(is_ahead, clock_offset_us)) / 1e6).alias("most_ahead_s"),
            F.max(when(is_ahead | is_reset, col("appended_at"))).alias("last_fault_at"),
        )
        .where(all_not_null("last_fault_at"))
    )


@job
def shared_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device IDs that appear in two locations at once because several units share them."""
    return find_shared_ids(read_table(spark, data_dir, "gps_data"))


@job
def device_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose clocks run ahead of the broker's or have been reset."""
    return find_clock_faults(read_table(spark, data_dir, "topic_messages"))
