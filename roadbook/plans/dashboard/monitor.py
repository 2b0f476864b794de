"""Training monitor: push every suspension to the dashboard, enriched with the speed and weather at the time."""

import math
import uuid
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct, when
from pyspark.sql.types import StructType

from roadbook.functions.json_text import flatten_location
from roadbook.functions.times import MINUTE, micros, micros_between
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.asof import asof_join
from roadbook.plans.dashboard.push import push_table
from roadbook.plans.storage.registration import ensure_default_database
from roadbook.records import FAILURES, VEHICLE, WEATHER
from roadbook.session import parallelism
from roadbook.sinks.catalog import create_database, register_external_table
from roadbook.sinks.receivers import FolderReceiver, Pace, Receiver
from roadbook.sources.brokers import Broker, FolderBroker
from roadbook.sources.tables import table_path
from roadbook.streaming.ingest import ingest_topic
from roadbook.streaming.runtime import run_streams
from roadbook.workspace import new_run_path

ROW_SCHEMA = (
    "id string, device_id string, event_time timestamp, num_failures int, description string, "
    "latitude double, longitude double, speed double, weather_condition string, temperature double"
)

_ARRIVAL_ORDER = ("partition_no", "offset_no")
_DEVICE_TIME_KEYS = ("device_id", "event_time")


def run_training_monitor(
    spark: SparkSession, broker: Broker, root: str, database: str, receiver: Receiver
) -> DataFrame:
    """Ingest new messages from the three topics into ``root``, register the tables and push all suspensions.

    The receiver controls the delivery rate. Returns the stored delivery log of all batches.
    """
    records = (FAILURES, VEHICLE, WEATHER)
    run_streams(
        ingest_topic(spark, broker, record, root, keep=_ARRIVAL_ORDER, strict=True)
        for record in records
    )
    create_database(spark, database)
    table_names = (
        register_external_table(
            spark, database, record.name, table_path(root, record.name)
        )
        for record in records
    )
    enriched = enrich_suspensions(*map(spark.table, table_names))
    return push_table(enriched, receiver, f"{root}/delivery_logs/{uuid.uuid4().hex}")


def enrich_suspensions(
    failures: DataFrame,
    vehicles: DataFrame,
    weather: DataFrame,
    max_age: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Deduplicate suspensions and as-of join the device's latest speed and weather, if no older than ``max_age``.

    For duplicate suspensions and simultaneous readings, the lowest (``partition_no``, ``offset_no``) is kept.
    """
    suspended = failures.where(all_not_null("id") & (col("num_failures") > 0))
    suspensions = _deduplicate_messages(
        suspended,
        ["id"],
        [*_DEVICE_TIME_KEYS, "num_failures", "description", "location_json"],
        "sent",
    )
    speeds = _deduplicate_messages(
        vehicles, _DEVICE_TIME_KEYS, ["event_time", "speed"], "vehicle"
    )
    conditions = _deduplicate_messages(
        weather,
        _DEVICE_TIME_KEYS,
        ["event_time", "weather_condition", "temperature"],
        "weather",
    )
    readings = speeds.unionByName(conditions, allowMissingColumns=True)

    joined = asof_join(
        suspensions.select("id", "sent.*"),
        readings,
        ["device_id"],
        "event_time",
        ["id"],
    )
    fresh_values = {
        field: when(
            micros_between(f"{source}.event_time", "event_time") <= micros(max_age),
            col(source)[field],
        )
        for source, field in (
            ("vehicle", "speed"),
            ("weather", "weather_condition"),
            ("weather", "temperature"),
        )
    }
    return flatten_location(joined.withColumns(fresh_values)).to(
        StructType.fromDDL(ROW_SCHEMA)
    )


def _deduplicate_messages(
    messages: DataFrame, keys: Sequence[str], value_cols: Sequence[str], output_col: str
) -> DataFrame:
    first_message = min_by(struct(*value_cols), struct(*_ARRIVAL_ORDER))
    return (
        messages.where(all_not_null(*_DEVICE_TIME_KEYS))
        .groupBy(*keys)
        .agg(first_message.alias(output_col))
    )


@job
def suspensions_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training monitor on the three topics and return the suspensions as the dashboard received them."""
    root = new_run_path(spark, "training-monitor")
    receiver = FolderReceiver(
        f"{root}/received", Pace(batches_per_s=math.inf, connections=parallelism(spark))
    )
    run_training_monitor(
        spark,
        FolderBroker.in_data_folder(data_dir),
        root,
        ensure_default_database(spark, root),
        receiver,
    )
    return receiver.records(spark, StructType.fromDDL(ROW_SCHEMA)).drop("batch_no")
