"""Ingest topics into typed, append-only Parquet tables. Ingestion is stateless, shuffle-free and drops no messages."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from roadbook.functions.times import format_interval
from roadbook.jobs import job
from roadbook.records import (
    ALLOWED_LATENESS,
    EMERGENCY,
    FAILURES,
    GPS,
    TELEMETRY_RECORD_TYPES,
    TRAFFIC,
    VEHICLE,
    WEATHER,
    RecordType,
)
from roadbook.sources.brokers import Broker, FolderBroker
from roadbook.sources.messages import decode
from roadbook.sources.tables import table_path
from roadbook.streaming.runtime import LiveTable, append_to_table, run_streams
from roadbook.workspace import new_run_path


def ingest_topic(
    spark: SparkSession,
    broker: Broker,
    record: RecordType,
    root: str,
    topic: str | None = None,
    keep: Sequence[str] = (),
    strict: bool = False,
) -> LiveTable:
    """Append a topic's messages to their table in the data directory ``root``, with exactly-once semantics.

    ``keep`` lists additional message columns to store, such as ``offset_no``; for ``strict``, see `decode`. The
    watermark only reports event-time progress: late rows are still stored.
    """
    decoded = decode(
        broker.subscribe(spark, [topic or record.name]), record, keep, strict
    )
    decoded = decoded.withWatermark("event_time", format_interval(ALLOWED_LATENESS))
    return append_to_table(
        decoded, table_path(root, record.name), f"{root}/checkpoints/{record.name}"
    )


def ingest_topics(
    spark: SparkSession,
    broker: Broker,
    root: str,
    record_types: Sequence[RecordType] = TELEMETRY_RECORD_TYPES,
    topics: Mapping[str, str] | None = None,
    every: str | None = None,
) -> dict[str, DataFrame]:
    """Run one ingestion stream per record type until all finish or one fails, and return the tables by name.

    ``topics`` maps table names to topic names where the two differ.
    """
    topics = topics or {}
    tables = {
        record.name: ingest_topic(spark, broker, record, root, topics.get(record.name))
        for record in record_types
    }
    run_streams(tables.values(), every)
    return {name: table.read() for name, table in tables.items()}


def summarise_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, null timestamp count and event-time range."""
    summaries = (
        df.agg(
            lit(name).alias("topic"),
            count("*").alias("n_rows"),
            count_if(col("event_time").isNull()).alias("n_untimed"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def _ingest_logged_topic(
    spark: SparkSession, data_dir: str, record: RecordType
) -> DataFrame:
    return ingest_topic(
        spark,
        FolderBroker.in_data_folder(data_dir),
        record,
        new_run_path(spark, "ingest"),
    ).catch_up()


@job
def ingest_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the five telemetry topics concurrently and summarise the resulting tables."""
    broker = FolderBroker.in_data_folder(data_dir)
    return summarise_tables(ingest_topics(spark, broker, new_run_path(spark, "ingest")))


@job
def ingest_vehicle_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the vehicle topic. The location is stored as a JSON string."""
    return _ingest_logged_topic(spark, data_dir, VEHICLE)


@job
def ingest_gps_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the GPS topic."""
    return _ingest_logged_topic(spark, data_dir, GPS)


@job
def ingest_traffic_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the traffic camera topic. Snapshots are stored in full without decoding."""
    return _ingest_logged_topic(spark, data_dir, TRAFFIC)


@job
def ingest_weather_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weather and air quality topic, including each reading's device id."""
    return _ingest_logged_topic(spark, data_dir, WEATHER)


@job
def ingest_emergency_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the emergency report topic."""
    return _ingest_logged_topic(spark, data_dir, EMERGENCY)


@job
def ingest_failures_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the test-drive topic, where most producers spell the device key ``deviceID``."""
    return _ingest_logged_topic(spark, data_dir, FAILURES)
