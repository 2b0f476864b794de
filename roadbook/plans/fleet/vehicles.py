"""Vehicle profile history per device and fleet summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from roadbook.functions.values import valid_speed_or_null, trim_or_unknown, all_not_null
from roadbook.jobs import job
from roadbook.operators.dedupe import build_device_series, deduplicate_records
from roadbook.operators.scans import next_row
from roadbook.sinks.tables import materialize_table
from roadbook.sources.tables import read_table
from roadbook.workspace import new_run_path

_PROFILE_COLS = ("make", "model", "model_year", "fuel_type")
_ROLLUP_COLS = ("fuel_type", "make", "model")


def build_profile_history(vehicles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each device's vehicle profile. ``valid_to`` is null for the current version."""
    profile = struct(*_PROFILE_COLS)
    next_profile_differs = col("after.profile") != profile
    return (
        build_device_series(
            vehicles.where(all_not_null(*_PROFILE_COLS)), *_PROFILE_COLS
        )
        .scan(after=next_row("event_time", profile.alias("profile")))
        .runs(
            ends=next_profile_differs,
            alike=_PROFILE_COLS,
            valid_from=(F.min, "event_time"),
            valid_to=(F.max, when(next_profile_differs, col("after.event_time"))),
            n_records=(F.sum, lit(1)),
        )
        .withColumnRenamed("run_no", "version_no")
    )


def summarise_fleet(vehicles: DataFrame) -> DataFrame:
    """Roll up record counts, device counts and speeds by trimmed, lowercased fuel type, make and model."""
    # Pre-aggregate per device so there are far fewer rows to normalise and to expand for each rollup level.
    per_device = (
        deduplicate_records(
            vehicles, *_ROLLUP_COLS, "device_id", valid_speed_or_null().alias("speed")
        )
        .groupBy(*_ROLLUP_COLS, "device_id")
        .agg(
            count("*").alias("n"),
            count("speed").alias("n_speeds"),
            F.sum("speed").alias("speed_sum"),
            F.max("speed").alias("top_speed"),
        )
        .withColumns(
            {column: trim_or_unknown(lower(column)) for column in _ROLLUP_COLS}
        )
    )
    # A zero-count placeholder row ensures the grand total is emitted even for empty input.
    placeholder = vehicles.sparkSession.range(0, 1, numPartitions=1).toDF("n")
    return (
        per_device.unionByName(
            placeholder.withColumns(dict.fromkeys(_ROLLUP_COLS, lit(""))),
            allowMissingColumns=True,
        )
        .rollup(*_ROLLUP_COLS)
        .agg(
            F.sum("n").alias("n_records"),
            count_distinct("device_id").alias("n_devices"),
            try_divide(F.sum("speed_sum"), F.sum("n_speeds")).alias("mean_speed"),
            F.max("top_speed").alias("max_speed"),
        )
        .where((col("n_records") > 0) | col("fuel_type").isNull())
    )


@job
def vehicle_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each device's vehicle profile history with validity intervals."""
    return materialize_table(
        build_profile_history(read_table(spark, data_dir, "vehicle_data")),
        new_run_path(spark, "profiles"),
    )


@job
def fleet_speed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fleet size and speed by fuel type, make and model."""
    return summarise_fleet(read_table(spark, data_dir, "vehicle_data"))
