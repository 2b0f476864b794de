"""Streams that forward records to a deduplicated table or to the dashboard."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadbook.functions.json_text import flatten_location
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.dedupe import deduplicate_within_batches
from roadbook.plans.dashboard.push import push_table
from roadbook.records import TABLES_WITH_ID
from roadbook.sinks.receivers import OUTCOME_SCHEMA, FolderReceiver, Receiver
from roadbook.sinks.tables import read_parquet_paths
from roadbook.sources.brokers import FolderBroker
from roadbook.sources.messages import with_record_id
from roadbook.sources.tables import stream_table
from roadbook.streaming.runtime import (
    LiveTable,
    append_to_table,
    for_each_batch,
    run_streams,
)
from roadbook.workspace import glob_paths, new_run_path


class DeliveryError(RuntimeError):
    """Raised when a micro-batch is not fully delivered to the dashboard."""


def store_distinct_messages(messages: DataFrame, folder: str) -> LiveTable:
    """Append messages deduplicated by topic and record id. State never expires, as duplicates can arrive days late."""
    keys = ["topic", "id"]
    deduplicated = deduplicate_within_batches(
        with_record_id(messages).where(all_not_null("id")), keys
    ).dropDuplicates(keys)
    return append_to_table(deduplicated, f"{folder}/messages", f"{folder}/checkpoint")


def push_new_records(records: DataFrame, receiver: Receiver, folder: str) -> LiveTable:
    """Push incoming records with at-least-once delivery. The returned table logs each delivery batch's outcome.

    If a batch still fails after the receiver's own retries, the stream stops without advancing its checkpoint,
    and the micro-batch is resent on restart.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        outcomes = push_table(
            batch,
            receiver,
            f"{folder}/log/micro_batch={batch_id}/attempt={uuid.uuid4().hex}",
        )
        if failure := outcomes.where(~col("delivered")).first():
            raise DeliveryError(
                f"micro-batch {batch_id} was not fully delivered: {failure.error}"
            )

    def read_log() -> DataFrame:
        schema = f"{OUTCOME_SCHEMA}, micro_batch bigint, attempt string"
        return read_parquet_paths(
            records.sparkSession,
            schema,
            glob_paths(records.sparkSession, folder, "log"),
        )

    return LiveTable(
        for_each_batch(records.where(all_not_null("id")), process_batch, folder),
        read_log,
    )


@job
def stream_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the records from the live topics."""
    messages = FolderBroker.in_data_folder(data_dir).subscribe(spark, TABLES_WITH_ID)
    deduplicated = store_distinct_messages(
        messages, new_run_path(spark, "distinct-records")
    ).catch_up()
    return deduplicated.select("topic", "id", "partition_no", "offset_no")


@job
def stream_dashboard_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push newly stored vehicle records to the dashboard and return the distinct records it received."""
    folder = new_run_path(spark, "dashboard-stream")
    receiver = FolderReceiver(f"{folder}/received")
    vehicles = stream_table(spark, data_dir, "vehicle_data")
    payload = vehicles.select("id", "device_id", "event_time", "speed", "location_json")
    run_streams([push_new_records(payload, receiver, folder)])
    return (
        receiver.records(spark, flatten_location(payload).schema)
        .drop("batch_no")
        .dropDuplicates(["id"])
    )
