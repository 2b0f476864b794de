"""End-to-end pipeline for vehicle records: from the topic through storage and the catalog to the dashboard."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadbook.jobs import job
from roadbook.plans.dashboard.push import push_table
from roadbook.plans.dashboard.views import build_dashboard_rows
from roadbook.plans.storage.registration import ensure_default_database
from roadbook.records import VEHICLE
from roadbook.sinks.catalog import register_external_table
from roadbook.sinks.receivers import FolderReceiver, Receiver
from roadbook.sources.brokers import Broker, FolderBroker
from roadbook.sources.tables import table_path
from roadbook.streaming.ingest import ingest_topic
from roadbook.workspace import new_run_path


def refresh_dashboard(
    spark: SparkSession, broker: Broker, root: str, receiver: Receiver
) -> DataFrame:
    """Ingest new messages from the vehicle topic, then push the full table and return its dashboard rows."""
    ingest_topic(spark, broker, VEHICLE, root).catch_up()
    table = register_external_table(
        spark,
        ensure_default_database(spark, root),
        VEHICLE.name,
        table_path(root, VEHICLE.name),
    )
    dashboard_rows = build_dashboard_rows(spark.table(table))
    push_table(dashboard_rows, receiver, f"{root}/delivery_logs/{uuid.uuid4().hex}")
    return dashboard_rows


@job
def topic_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the vehicle topic, register its table in the catalog and push it to the dashboard."""
    root = new_run_path(spark, "topic-to-dashboard")
    return refresh_dashboard(
        spark,
        FolderBroker.in_data_folder(data_dir),
        root,
        FolderReceiver(f"{root}/received"),
    )
