"""Populate ``api_responses`` by calling each service once per refresh point of a track file."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, xxhash64

from roadbook.functions.geodesy import POSITION_COLUMNS
from roadbook.functions.places import on_globe
from roadbook.plans.weather.hold import REFRESH_INTERVAL, plan_refreshes
from roadbook.sinks.tables import read_parquet_if_exists
from roadbook.sources.gpx import read_points
from roadbook.sources.services import Services
from roadbook.sources.tables import SCHEMAS, read_table, table_path
from roadbook.workspace import materialize


def ingest_responses(
    files: DataFrame,
    services: Services,
    data_dir: str,
    interval: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Send the API requests that have no stored response yet, append their responses and return the full table.

    ``requested_at`` is set to the point's timestamp, because the weather jobs join on that time.
    """
    spark = files.sparkSession
    path = table_path(data_dir, "api_responses")
    existing_responses = read_parquet_if_exists(spark, SCHEMAS["api_responses"], path)
    points = materialize(
        read_points(files).select(
            "file_id", "point_no", "device_id", "point_time", *POSITION_COLUMNS
        )
    )
    pending_requests = (
        plan_refreshes(points, ["file_id"], ["point_no"], interval)
        .where(on_globe())
        .groupBy("device_id", col("point_time").alias("requested_at"))
        .agg(F.min(struct(*POSITION_COLUMNS)).alias("position"))
        .select(
            "device_id",
            "requested_at",
            "position.*",
            explode(lit(list(services.urls))).alias("service"),
        )
        .join(existing_responses, ["device_id", "requested_at", "service"], "left_anti")
        .withColumn("response_id", xxhash64("device_id", "requested_at", "service"))
    )
    services.answer(pending_requests).select(*existing_responses.columns).write.mode(
        "append"
    ).parquet(path)
    return read_table(spark, data_dir, "api_responses")
