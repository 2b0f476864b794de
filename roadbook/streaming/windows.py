"""Streaming aggregations over tumbling, sliding and session windows.

Windows are upserted as they change, without waiting for a watermark, so the latest results are always available.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    when,
    window,
)

from roadbook.functions.times import (
    MINUTE,
    micros,
    micros_between,
    shift_timestamp,
    slot_start,
)
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.dedupe import latest_per_key, deduplicate_within_batches
from roadbook.operators.sessions import merge_spans
from roadbook.records import ALLOWED_LATENESS, GPS
from roadbook.sources.brokers import FolderBroker
from roadbook.sources.messages import decode
from roadbook.sources.tables import stream_table
from roadbook.streaming.runtime import LiveTable, merge_into_table
from roadbook.workspace import new_run_path

FLOW_WINDOW_DURATION = 15 * MINUTE
FLOW_SLIDE_DURATION = 5 * MINUTE
# Minimum inactivity gap that ends a training session.
SESSION_GAP = 10 * MINUTE


def maintain_speed_windows(messages: DataFrame, folder: str) -> LiveTable:
    """Maintain five-minute speed statistics per device from raw position messages, deduplicating GPS fixes.

    A fix is included if its event time is within two minutes of its broker append time. Unlike a watermark, this
    filter is deterministic on replay, and one device's clock skew cannot mark all other devices' events as late.
    """
    decoded = decode(messages, GPS, keep=["appended_at"], strict=True)
    is_on_time = F.abs(micros_between("event_time", "appended_at")) <= micros(
        ALLOWED_LATENESS
    )
    fixes = decoded.where(
        all_not_null("id", "device_id") & (col("speed") >= 0) & is_on_time
    )
    # The state store compares keys bytewise, so add zero to normalize -0.0 to 0.0.
    speed_stats = (
        deduplicate_within_batches(
            fixes.select(
                "id", "device_id", "event_time", (col("speed") + 0.0).alias("speed")
            )
        )
        .dropDuplicates()
        .groupBy("device_id", window("event_time", "5 minutes"))
        .agg(
            count("*").alias("n_fixes"),
            avg("speed").alias("mean_speed"),
            F.max("speed").alias("max_speed"),
        )
        .select(
            "device_id",
            col("window.start").alias("window_start"),
            "n_fixes",
            "mean_speed",
            "max_speed",
        )
    )
    get_latest_records = partial(
        latest_per_key, keys=["device_id", "window_start"], order=["n_fixes"]
    )
    return merge_into_table(
        speed_stats, get_latest_records, folder, output_mode="update"
    )


def maintain_camera_flow(sightings: DataFrame, folder: str) -> LiveTable:
    """Maintain sighting and exact distinct device counts per camera, in 15-minute windows sliding every 5 minutes.

    Structured Streaming has no exact distinct count, so devices are deduplicated per window and then counted.
    Record IDs are deduplicated before being exploded into windows, so each needs only one state store entry.
    """
    is_record = col("kind") == "id"
    start = col("window_start")
    window_starts = array(
        *(
            shift_timestamp(start, -steps * FLOW_SLIDE_DURATION)
            for steps in range(FLOW_WINDOW_DURATION // FLOW_SLIDE_DURATION)
        )
    )

    def explode_windows(df: DataFrame, condition: Column) -> DataFrame:
        return df.withColumn(
            "window_start",
            explode(when(condition, window_starts).otherwise(array(start))),
        )

    identifiers = (
        sightings.where(all_not_null("id", "camera_id", "event_time"))
        .withColumn("window_start", slot_start("event_time", FLOW_SLIDE_DURATION))
        .unpivot(["camera_id", "window_start"], ["id", "device_id"], "kind", "name")
        .where(all_not_null("name"))
    )
    flow_counts = (
        explode_windows(
            explode_windows(
                deduplicate_within_batches(identifiers), ~is_record
            ).dropDuplicates(),
            is_record,
        )
        .groupBy("camera_id", "window_start")
        .agg(
            count_if(is_record).alias("n_sightings"),
            count_if(~is_record).alias("n_devices"),
        )
    )
    get_latest_records = partial(
        latest_per_key, keys=["camera_id", "window_start"], order=["n_sightings"]
    )
    return merge_into_table(
        flow_counts, get_latest_records, folder, output_mode="update"
    )


def maintain_training_sessions(failures: DataFrame, folder: str) -> LiveTable:
    """Sessionize test ticks per device. Each new tick starts as a single-event session and is then merged."""
    required_columns = ("id", "device_id", "event_time")
    fault_count = greatest("num_failures", lit(0)).cast("bigint")
    sessions = (
        deduplicate_within_batches(
            failures.where(all_not_null(*required_columns)).select(
                *required_columns, "num_failures"
            ),
            ["id"],
        )
        .dropDuplicates(["id"])
        .select(
            "device_id",
            col("event_time").alias("start_time"),
            col("event_time").alias("end_time"),
            lit(1).cast("bigint").alias("n_ticks"),
            (fault_count > 0).cast("bigint").alias("n_suspensions"),
            fault_count.alias("n_faults"),
        )
    )
    return merge_into_table(sessions, _merge_sessions, folder)


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    totals = (
        F.sum(column).alias(column)
        for column in ("n_ticks", "n_suspensions", "n_faults")
    )
    return merge_spans(
        sessions, "device_id", SESSION_GAP - timedelta(microseconds=1), *totals
    )


@job
def stream_speed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain five-minute speed statistics for each device from the raw position topic."""
    messages = FolderBroker.in_data_folder(data_dir).subscribe(spark, [GPS.name])
    return maintain_speed_windows(
        messages, new_run_path(spark, "speed-windows")
    ).catch_up()


@job
def stream_camera_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain traffic counts per camera over sliding fifteen-minute windows."""
    sightings = stream_table(spark, data_dir, "traffic_data")
    return maintain_camera_flow(
        sightings, new_run_path(spark, "camera-flow")
    ).catch_up()


@job
def stream_training_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of training sessions with their suspension and fault counts."""
    failures = stream_table(spark, data_dir, "failures_data")
    return maintain_training_sessions(
        failures, new_run_path(spark, "sessions")
    ).catch_up()
