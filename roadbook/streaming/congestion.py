"""Streaming congestion alerts for grid cells where traffic is well below the baseline speed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, explode, lit, when

from roadbook.functions.geodesy import POSITION_COLUMNS
from roadbook.functions.places import has_gps_fix, grid_cell_columns
from roadbook.functions.times import MINUTE, slot_start
from roadbook.functions.values import has_plausible_speed, all_not_null
from roadbook.jobs import job
from roadbook.operators.dedupe import latest_per_key, deduplicate_within_batches
from roadbook.records import GPS
from roadbook.sources.brokers import FolderBroker
from roadbook.sources.messages import decode
from roadbook.sources.tables import read_table
from roadbook.streaming.runtime import LiveTable, merge_into_table
from roadbook.workspace import materialize, new_run_path

CELLS_PER_DEGREE = 100
ALERT_WINDOW = 15 * MINUTE

_CELL_KEYS = ["cell_lat", "cell_lon"]
_WINDOW_KEYS = [*_CELL_KEYS, "window_start"]
_FIX_IDENTITY_COLS = ("id", "device_id", "event_time")


def compute_baseline_speeds(history: DataFrame, min_fixes: int = 20) -> DataFrame:
    """Return the mean historical speed of each grid cell with at least ``min_fixes`` distinct valid GPS fixes."""
    fixes = _prepare_valid_fixes(history).distinct()
    cell_stats = fixes.groupBy(*_CELL_KEYS).agg(
        avg("speed").alias("usual_speed"), count("*").alias("n")
    )
    return cell_stats.where(col("n") >= min_fixes).drop("n")


def alert_on_congestion(
    messages: DataFrame,
    history: DataFrame,
    folder: str,
    speed_ratio: float = 0.5,
    min_devices: int = 2,
) -> LiveTable:
    """Maintain congestion alerts per grid cell and 15-minute window.

    An alert requires at least ``min_devices`` devices and a mean speed below ``speed_ratio`` times the baseline.
    Each fix is counted once, however late it arrives. Baselines are computed once at startup. Uncongested windows
    are also stored, unflagged, so later fixes can raise, update or retract an alert.
    """
    fixes = _prepare_valid_fixes(decode(messages, GPS, strict=True))
    fixes = fixes.withColumn("window_start", slot_start("event_time", ALERT_WINDOW))
    # Streaming does not support distinct counts, so add a marker row that deduplicates to one per device and window.
    is_fix = col("is_fix")
    fix_cols = (
        when(is_fix, col(name)).alias(name)
        for name in ("id", "event_time", "speed", *POSITION_COLUMNS)
    )
    exploded = fixes.withColumn("is_fix", explode(lit([True, False]))).select(
        *_WINDOW_KEYS, "device_id", is_fix, *fix_cols
    )
    window_stats = (
        deduplicate_within_batches(exploded)
        .dropDuplicates()
        .groupBy(*_WINDOW_KEYS)
        .agg(
            count_if(~is_fix).alias("n_devices"),
            avg("speed").alias("mean_speed"),
            count("id").alias("n_fixes"),
        )
        .join(materialize(compute_baseline_speeds(history)), _CELL_KEYS)
    )
    is_alert = (col("n_devices") >= min_devices) & (
        col("mean_speed") < speed_ratio * col("usual_speed")
    )
    get_latest = partial(latest_per_key, keys=_WINDOW_KEYS, order=["n_fixes"])
    table = merge_into_table(
        window_stats.withColumn("is_alert", is_alert),
        get_latest,
        folder,
        output_mode="update",
    )
    return LiveTable(
        table.writer, lambda: table.read().where("is_alert").drop("is_alert", "n_fixes")
    )


def _prepare_valid_fixes(fixes: DataFrame) -> DataFrame:
    # The state store compares keys as bytes, so add zero to normalise -0.0 to 0.0.
    numeric_cols = (
        (col(name) + 0.0).alias(name) for name in ("speed", *POSITION_COLUMNS)
    )
    valid_fixes = fixes.where(
        all_not_null(*_FIX_IDENTITY_COLS) & has_plausible_speed() & has_gps_fix()
    )
    return valid_fixes.select(*_FIX_IDENTITY_COLS, *numeric_cols).withColumns(
        grid_cell_columns(CELLS_PER_DEGREE)
    )


@job
def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when live traffic in a grid cell falls below half its baseline speed."""
    messages = FolderBroker.in_data_folder(data_dir).subscribe(spark, [GPS.name])
    history = read_table(spark, data_dir, GPS.name)
    return alert_on_congestion(
        messages, history, new_run_path(spark, "congestion")
    ).catch_up()
