"""Streaming views of emergency reports, which may be duplicated or arrive out of order."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, struct, when

from roadbook.functions.times import MINUTE, slot
from roadbook.functions.values import has_valid_speed, all_not_null
from roadbook.jobs import job
from roadbook.operators.asof import with_trailing_window_summary
from roadbook.operators.dedupe import latest_per_key
from roadbook.plans.incidents.lifecycle import ACTIVE, RESOLVED, is_incident_report
from roadbook.sinks.tables import VersionedTable
from roadbook.sources.tables import stream_table
from roadbook.streaming.runtime import LiveTable, for_each_batch, merge_into_table
from roadbook.workspace import materialize, new_run_path

ACCIDENT_LOOKBACK = 2 * MINUTE

_RECORD_COLS = ("id", "device_id", "event_time")
_RECORD_SCHEMA = "id string, device_id string, event_time timestamp"
_EVENT_SCHEMA = f"{_RECORD_SCHEMA}, speed double, slot bigint"


def track_active_incidents(reports: DataFrame, folder: str) -> LiveTable:
    """Maintain the incidents whose latest report is active. Resolved reports take precedence on timestamp ties.

    Resolved incidents are retained as tombstones and filtered on read, so an older active report cannot reopen them.
    """
    status = col("incident_status")
    is_resolved = status == RESOLVED
    status_updates = reports.where(
        is_incident_report() & status.isin(ACTIVE, RESOLVED)
    ).select(
        "incident_id",
        "device_id",
        "incident_type",
        "event_time",
        *(
            when(~is_resolved, col(name)).alias(name)
            for name in ("location_json", "description")
        ),
        is_resolved.alias("is_resolved"),
        "id",
    )
    get_latest = partial(
        latest_per_key, keys=["incident_id"], order=["event_time", "is_resolved", "id"]
    )
    table = merge_into_table(status_updates, get_latest, folder)
    return LiveTable(
        table.writer,
        lambda: table.read().where(~col("is_resolved")).drop("is_resolved", "id"),
    )


def measure_speed_before_accidents(
    reports: DataFrame,
    fixes: DataFrame,
    folder: str,
    lookback: timedelta = ACCIDENT_LOOKBACK,
) -> LiveTable:
    """Maintain the fix count, maximum speed and last speed in each active accident report's lookback window.

    A stream-stream join would emit every report-fix pair and drop rows behind its watermark. Instead, each stream
    is written to a log sorted by time bucket. A batch recomputes only the reports whose lookback window it may
    affect, and reads only the buckets they need.
    """
    speeds = VersionedTable(
        reports.sparkSession,
        f"{folder}/speeds",
        f"{_RECORD_SCHEMA}, n_fixes bigint, max_speed double, last_speed double",
        partial(latest_per_key, keys=["id"], order=["n_fixes"]),
    )
    report_log, fix_log = (
        VersionedTable(
            reports.sparkSession, f"{folder}/{name}", _EVENT_SCHEMA, sorted_by="slot"
        )
        for name in ("reports", "fixes")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        report_log.commit(batch_id, batch.where(col("speed").isNull()))
        fix_log.commit(batch_id, batch.where(all_not_null("speed")))
        affected = _filter_by_time_buckets(report_log, of=batch, neighbour=1)
        speeds.commit(
            batch_id,
            _summarise_lookback_speeds(
                affected,
                _filter_by_time_buckets(fix_log, of=affected, neighbour=-1),
                lookback,
            ),
        )

    is_active_accident = (col("incident_type") == "Accident") & (
        col("incident_status") == ACTIVE
    )
    # After the union, a null speed distinguishes reports from fixes.
    events = (
        reports.where(is_active_accident)
        .select(*_RECORD_COLS)
        .unionByName(
            fixes.where(has_valid_speed()).select(*_RECORD_COLS, "speed"),
            allowMissingColumns=True,
        )
        .where(all_not_null(*_RECORD_COLS))
        .withColumn("slot", slot("event_time", lookback))
    )
    return LiveTable(for_each_batch(events, process_batch, folder), speeds.read)


def _filter_by_time_buckets(
    log: VersionedTable, of: DataFrame, neighbour: int
) -> DataFrame:
    """Return distinct log records matching a row in ``of`` by device and time bucket (same or ``neighbour`` offset)."""
    bucket_keys = of.select(
        "device_id", explode(array("slot", col("slot") + neighbour)).alias("slot")
    )
    return materialize(log.read(keys=bucket_keys).distinct())


def _summarise_lookback_speeds(
    reports: DataFrame, fixes: DataFrame, lookback: timedelta
) -> DataFrame:
    last_fix = struct("event_time", "id", "speed").alias("last")
    readings = fixes.select(*_RECORD_COLS, col("speed").alias("max_speed"), last_fix)
    summary = with_trailing_window_summary(
        reports.select(*_RECORD_COLS),
        readings,
        ["device_id"],
        "event_time",
        "id",
        lookback,
    )
    return summary.withColumns(
        {"n_fixes": col("n_readings"), "last_speed": col("last.speed")}
    )


@job
def stream_incident_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the table of currently active incidents."""
    reports = stream_table(spark, data_dir, "emergency_data")
    return track_active_incidents(
        reports, new_run_path(spark, "incident-board")
    ).catch_up()


@job
def stream_incident_speed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rider's speed in the two minutes before each accident report."""
    reports = stream_table(spark, data_dir, "emergency_data")
    fixes = stream_table(spark, data_dir, "gps_data")
    return measure_speed_before_accidents(
        reports, fixes, new_run_path(spark, "accident-speeds")
    ).catch_up()
