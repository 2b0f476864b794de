"""Republish stored records to their topics, to backfill a new consumer or replay a day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, get_json_object

from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.records import TELEMETRY_RECORD_TYPES, VEHICLE, RecordType
from roadbook.sinks.messages import encode
from roadbook.sources.brokers import Broker, FolderBroker
from roadbook.sources.tables import read_table
from roadbook.workspace import new_run_path


def publish_records(
    records: DataFrame,
    record_type: RecordType,
    broker: Broker,
    topic: str | None = None,
) -> None:
    """Publish every record with a non-null message key."""
    broker.publish(
        encode(records, record_type).where(all_not_null("msg_key")),
        topic or record_type.name,
    )


@job
def vehicle_publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored vehicle records as keyed JSON messages and return the topic's contents."""
    broker = FolderBroker(new_run_path(spark, "topics"))
    publish_records(read_table(spark, data_dir, VEHICLE.name), VEHICLE, broker)
    key = col("msg_key").cast("string")
    value = col("msg_value").cast("string")
    return broker.read(spark).select(
        key, get_json_object(value, "$.timestamp").alias("timestamp_text"), value
    )


@job
def publish_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all five telemetry tables and count the messages and distinct keys in each topic."""
    broker = FolderBroker(new_run_path(spark, "topics"))
    for record_type in TELEMETRY_RECORD_TYPES:
        publish_records(
            read_table(spark, data_dir, record_type.name), record_type, broker
        )
    counts = count("*").alias("n_messages"), count_distinct("msg_key").alias("n_keys")
    return broker.read(spark).groupBy("topic").agg(*counts)
