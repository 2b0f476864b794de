"""Combine the records that a device sends at each tick into one wide row."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.series import Series
from roadbook.sinks.tables import materialize_table
from roadbook.sources.tables import read_table
from roadbook.workspace import new_run_path

_TICK_KEYS = ("device_id", "event_time")
# Maps each source table's columns to their names in the wide table.
_COLUMN_MAP_BY_TABLE = {
    "vehicle_data": {"id": "vehicle_record_id", "speed": "speed", "make": "make"},
    "gps_data": {
        "id": "gps_record_id",
        "latitude": "latitude",
        "longitude": "longitude",
        "direction": "direction",
    },
    "traffic_data": {"camera_id": "camera_id"},
    "emergency_data": {
        "incident_type": "incident_type",
        "incident_status": "incident_status",
    },
}


def assemble_ticks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per device and event time, using the record with the lowest id from each table.

    A union and a single shuffle replace three full outer joins.
    """
    source_dfs = (
        tables[name]
        .where(all_not_null("id", *_TICK_KEYS))
        .select(
            *_TICK_KEYS,
            lit(name).alias("source"),
            "id",
            struct(*dict.fromkeys(["id", *column_map])).alias(name),
        )
        for name, column_map in _COLUMN_MAP_BY_TABLE.items()
    )
    records = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        source_dfs,
    )
    ticks = (
        Series.of(records, _TICK_KEYS, ["source", "id"], has_copies=True)
        .rows.groupBy(*_TICK_KEYS)
        .agg(
            *(F.min(name).alias(name) for name in _COLUMN_MAP_BY_TABLE),
            count("*").alias("n_records"),
        )
    )
    output_cols = (
        col(f"{name}.{column}").alias(output_name)
        for name, column_map in _COLUMN_MAP_BY_TABLE.items()
        for column, output_name in column_map.items()
    )
    return ticks.select(*_TICK_KEYS, *output_cols, "n_records")


@job
def tick_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide table of vehicle, GPS, camera and emergency records, with nulls for missing records."""
    ticks = assemble_ticks(
        {name: read_table(spark, data_dir, name) for name in _COLUMN_MAP_BY_TABLE}
    )
    return materialize_table(ticks, new_run_path(spark, "ticks"))
