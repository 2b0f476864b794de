"""Monitor devices from their GPS fixes: latest positions, geofence crossings and inactivity."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, when

from roadbook.functions.places import TEST_ZONE, Zone, has_gps_fix
from roadbook.functions.times import MINUTE, micros, shift_timestamp, slot
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.dedupe import latest_per_key
from roadbook.operators.scans import next_row, aggregate_over_key, previous
from roadbook.operators.series import Series
from roadbook.sinks.tables import VersionedTable
from roadbook.sources.tables import stream_table
from roadbook.streaming.runtime import LiveTable, for_each_batch_range, merge_into_table
from roadbook.workspace import materialize, new_run_path

INACTIVITY_TIMEOUT = 5 * MINUTE

_FIX_ORDER = ["event_time", "id"]
_FIX_SCHEMA = "id string, device_id string, event_time timestamp"
_LAST_SEEN_SCHEMA = "device_id string, last_seen timestamp"
_get_latest_fixes = partial(latest_per_key, keys=["device_id"], order=_FIX_ORDER)


def track_latest_positions(fixes: DataFrame, folder: str) -> LiveTable:
    """Upsert the latest fix for each device. A late or duplicate fix never overwrites a newer one."""
    valid_fixes = fixes.where(
        all_not_null("id", "device_id", "event_time") & has_gps_fix()
    )
    positions = valid_fixes.select(
        "device_id", "id", "event_time", "latitude", "longitude", "speed", "direction"
    )
    return merge_into_table(positions, _get_latest_fixes, folder)


def track_zone_crossings(
    fixes: DataFrame, folder: str, zone: Zone = TEST_ZONE
) -> LiveTable:
    """Append the fixes at which a device enters or leaves a zone. Devices are assumed to start outside.

    Each device's last stored fix is prepended to its new fixes. Fixes that are not newer than it, including
    duplicates, are ignored.
    """
    crossings = VersionedTable(
        fixes.sparkSession, f"{folder}/crossings", f"{_FIX_SCHEMA}, crossing string"
    )
    state_schema = f"{_FIX_SCHEMA}, inside boolean"
    state = VersionedTable(
        fixes.sparkSession,
        f"{folder}/sides",
        state_schema,
        _get_latest_fixes,
        sorted_by="device_id",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = state.read(before=batch_id, keys=batch.select("device_id"))
        crossings.commit(batch_id, _detect_crossings(batch, previous_state))
        state.commit(batch_id, _get_latest_fixes(batch))

    valid_fixes = fixes.where(
        all_not_null("id", "device_id", "event_time") & has_gps_fix()
    )
    flagged = valid_fixes.select(
        "id", "device_id", "event_time", zone.contains().alias("inside")
    )
    return LiveTable(
        for_each_batch_range(flagged, unix_micros("event_time"), process_batch, folder),
        crossings.read,
    )


def _detect_crossings(fixes: DataFrame, previous_state: DataFrame) -> DataFrame:
    sort_key = struct(*_FIX_ORDER)
    combined = fixes.unionByName(
        previous_state.withColumn("known", sort_key), allowMissingColumns=True
    )
    return (
        Series.of(combined, ["device_id"], [*_FIX_ORDER, "known"], has_copies=True)
        .scan(
            was_inside=previous("inside"),
            known_up_to=aggregate_over_key(F.max, "known"),
        )
        .rows.where(col("known_up_to").isNull() | (sort_key > col("known_up_to")))
        .where(col("inside") != col("was_inside").eqNullSafe(True))
        .withColumn("crossing", when(col("inside"), "enter").otherwise("leave"))
    )


def alert_on_inactivity(
    fixes: DataFrame, folder: str, timeout: timedelta = INACTIVITY_TIMEOUT
) -> LiveTable:
    """Append an alert for each inactivity gap longer than ``timeout``. Fixes must arrive in event-time order.

    Time advances with the stream's maximum event time, so a gap is detected even if the device never reports
    again. State is retained only for devices seen within ``timeout`` of that time.
    """
    alerts = VersionedTable(
        fixes.sparkSession,
        f"{folder}/alerts",
        f"{_LAST_SEEN_SCHEMA}, alert_at timestamp",
    )
    active_devices = VersionedTable(
        fixes.sparkSession, f"{folder}/watched", _LAST_SEEN_SCHEMA
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A gap within a timeout-sized bucket cannot exceed the timeout, so only its first and last times matter.
        buckets = materialize(
            batch.union(active_devices.read_changes(batch_id - 1))
            .groupBy("device_id", slot("event_time", timeout).alias("slot"))
            .agg(
                F.min(unix_micros("event_time")).alias("begins"),
                F.max("event_time").alias("last_seen"),
            )
        )
        max_event_time = buckets.agg(F.max(unix_micros("last_seen"))).first()[0]
        gaps = (
            Series.of(buckets, ["device_id"], ["slot"])
            .scan(after=next_row("begins"))
            .rows
        )
        is_inactive = coalesce("after.begins", lit(max_event_time)) - unix_micros(
            "last_seen"
        ) > micros(timeout)
        alerts.commit(
            batch_id,
            gaps.where(is_inactive).withColumn(
                "alert_at", shift_timestamp("last_seen", timeout)
            ),
        )
        active_devices.commit(
            batch_id, gaps.where(col("after").isNull() & ~is_inactive)
        )

    heartbeats = fixes.where(all_not_null("device_id", "event_time")).select(
        "device_id", "event_time"
    )
    return LiveTable(
        for_each_batch_range(
            heartbeats, unix_micros("event_time"), process_batch, folder
        ),
        alerts.read,
    )


@job
def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each device's last known position for the live map."""
    fixes = stream_table(spark, data_dir, "gps_data")
    return track_latest_positions(fixes, new_run_path(spark, "positions")).catch_up()


@job
def stream_fence_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when a device enters or leaves the test zone."""
    fixes = stream_table(spark, data_dir, "gps_data", keep_order=True)
    return track_zone_crossings(fixes, new_run_path(spark, "crossings")).catch_up()


@job
def stream_silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a device sends no GPS fix for more than five minutes."""
    fixes = stream_table(spark, data_dir, "gps_data", keep_order=True)
    return alert_on_inactivity(fixes, new_run_path(spark, "silences")).catch_up()
