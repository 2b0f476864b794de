"""Streaming ingestion of uploaded track files into the track points table and a daily riding log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, lit

from roadbook.functions.times import parse_iso, utc_date
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.sinks.tables import VersionedTable
from roadbook.sources.gpx import RECORDER_NAMESPACE, read_point_texts, read_points
from roadbook.sources.tables import stream_table, table_path
from roadbook.streaming.runtime import LiveTable, append_to_table, for_each_batch
from roadbook.workspace import new_run_path

_LOG_SCHEMA = "device_id string, ride_date date, n_files bigint, n_points bigint, first_time timestamp, last_time timestamp"


def ingest_track_files(
    files: DataFrame, root: str, extension_namespace: str = RECORDER_NAMESPACE
) -> LiveTable:
    """Append each parseable file exactly once, as a single track, to ``track_points`` in data directory ``root``."""
    points = (
        read_points(files, extension_namespace)
        .where(all_not_null("point_no"))
        .drop("error")
    )
    tracks = points.withColumnRenamed("file_id", "track_id")
    return append_to_table(
        tracks, table_path(root, "track_points"), f"{root}/checkpoints/track_points"
    )


def keep_riding_log(files: DataFrame, folder: str) -> LiveTable:
    """Maintain file and point counts and first and last timestamps per device and date, skipping unparseable files."""
    log_table = VersionedTable(
        files.sparkSession, f"{folder}/log", _LOG_SCHEMA, _aggregate_upload_log
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_table.commit(batch_id, _aggregate_upload_log(_entries(batch_df)))

    return LiveTable(
        for_each_batch(
            files.select("file_id", "device_id", "gpx_xml"), upsert_batch, folder
        ),
        log_table.read,
    )


def _entries(files: DataFrame) -> DataFrame:
    """Return one log entry per file and UTC date."""
    return (
        read_point_texts(files, ["point_time"])
        .select(
            "file_id", "device_id", explode_outer("points.point_time").alias("time")
        )
        .withColumn("time", parse_iso(col("time")))
        .where(all_not_null("time"))
        .groupBy("file_id", "device_id", utc_date("time").alias("ride_date"))
        .agg(
            lit(1).alias("n_files"),
            count("*").alias("n_points"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def _aggregate_upload_log(entries: DataFrame) -> DataFrame:
    return entries.groupBy("device_id", "ride_date").agg(
        F.sum("n_files").alias("n_files"),
        F.sum("n_points").alias("n_points"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


@job
def stream_gpx_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each device's daily riding log from the stream of uploaded track files."""
    return keep_riding_log(
        stream_table(spark, data_dir, "gpx_files"), new_run_path(spark, "riding-log")
    ).catch_up()
