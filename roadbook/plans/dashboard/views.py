"""Dashboard views over the stored vehicle table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
    timestamp_micros,
)

from roadbook.functions.json_text import flatten_location
from roadbook.functions.times import MINUTE, micros, slot, time_parts
from roadbook.functions.values import valid_speed_or_null, all_not_null
from roadbook.jobs import job
from roadbook.operators.dedupe import deduplicate_records
from roadbook.sources.tables import read_table


def build_dashboard_rows(vehicles: DataFrame) -> DataFrame:
    """Flatten each row's location into numeric coordinates and add the time columns used for drill-down."""
    flattened = flatten_location(
        vehicles.select("id", "device_id", "event_time", "speed", "location_json")
    )
    return flattened.withColumns(time_parts("event_time"))


def get_latest_records(records: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` latest records, breaking ties by lowest ID.

    The ``n`` latest non-empty minutes contain at least ``n`` records. Filtering to those minutes first keeps
    the rest of the table out of the deduplication shuffle.
    """
    valid_records = records.where(all_not_null("id", "event_time"))
    minutes = valid_records.select(
        slot("event_time", MINUTE).alias("minute")
    ).distinct()
    cutoff_minute = (
        minutes.orderBy(desc("minute")).limit(n).agg(F.min("minute")).first()[0] or 0
    )
    recent = valid_records.where(
        col("event_time") >= timestamp_micros(lit(cutoff_minute * micros(MINUTE)))
    )
    return recent.dropDuplicates(["id"]).orderBy(desc("event_time"), "id").limit(n)


def rollup_by_time(vehicles: DataFrame) -> DataFrame:
    """Roll up record count, device count and mean speed by date, hour, minute and second. Rolled-up levels are null."""
    records = deduplicate_records(
        vehicles.where(all_not_null("event_time")), "event_time", "device_id", "speed"
    )
    time_cols = time_parts("event_time")
    levels = list(time_cols)
    return (
        records.withColumns(time_cols)
        .groupingSets([levels[:depth] for depth in range(1, len(levels) + 1)], *levels)
        .agg(
            count("*").alias("n_records"),
            count_distinct("device_id").alias("n_devices"),
            avg(valid_speed_or_null()).alias("mean_speed"),
        )
    )


@job
def vehicle_dashboard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored vehicle row with latitude, longitude, date, hour, minute and second columns."""
    return build_dashboard_rows(read_table(spark, data_dir, "vehicle_data"))


@job
def vehicle_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest vehicle records, to check that data is landing."""
    return get_latest_records(read_table(spark, data_dir, "vehicle_data"))


@job
def vehicle_time_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vehicle records at each drill-down level, from date to second."""
    return rollup_by_time(read_table(spark, data_dir, "vehicle_data"))
