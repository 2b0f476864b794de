"""Deliver stored rows to a dashboard's push API in small JSON batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count

from roadbook.functions.json_text import flatten_location
from roadbook.functions.values import floor_div
from roadbook.jobs import job
from roadbook.operators.batching import (
    in_order,
    collect_json_array,
    build_json_batches,
    row_to_json,
)
from roadbook.operators.dedupe import build_device_series
from roadbook.operators.scans import running_count
from roadbook.sinks.receivers import FolderReceiver, Receiver
from roadbook.sinks.tables import materialize_table
from roadbook.sources.tables import read_table
from roadbook.workspace import new_run_path

BATCH_SIZE = 10


def push_table(
    df: DataFrame, receiver: Receiver, log_path: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Deliver every row, flattening its location if present. Returns the stored delivery log of all batches."""
    return materialize_table(
        receiver.deliver(build_json_batches(flatten_location(df), batch_size)), log_path
    )


def batch_by_device(vehicles: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch each device's records in time order into deterministic JSON payloads."""
    value_cols = vehicles.drop("id", "device_id", "event_time").columns
    numbered = (
        build_device_series(vehicles, *value_cols)
        .scan(place=running_count())
        .rows.select(*vehicles.columns, "place")
    )
    records = flatten_location(numbered)
    return (
        records.withColumn("record", row_to_json(records.drop("place")))
        .groupBy("device_id", floor_div(col("place") - 1, batch_size).alias("batch_no"))
        .agg(
            count("*").cast("int").alias("n_records"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            array_join(in_order("id", "place"), ",").alias("record_ids"),
            collect_json_array("record", "place").alias("payload"),
        )
    )


@job
def dashboard_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the full vehicle table in JSON batches of ten, and return the records as received."""
    run_path = new_run_path(spark, "dashboard")
    vehicles = read_table(spark, data_dir, "vehicle_data")
    receiver = FolderReceiver(f"{run_path}/received")
    push_table(vehicles, receiver, f"{run_path}/log")
    return receiver.records(spark, flatten_location(vehicles).schema)


@job
def device_payload_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build deterministic JSON payloads of up to ten vehicle records for each device."""
    return batch_by_device(read_table(spark, data_dir, "vehicle_data"))
