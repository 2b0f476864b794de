"""Travel times and camera health metrics derived from camera sightings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    octet_length,
    sha2,
    unbase64,
    when,
    zeroifnull,
)

from roadbook.functions.times import seconds_between
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.dedupe import build_device_series, deduplicate_wide_records
from roadbook.operators.ranking import min_median_max
from roadbook.operators.scans import previous_row
from roadbook.sinks.tables import materialize_table
from roadbook.sources.tables import read_table
from roadbook.workspace import new_run_path

_BASE64_PATTERN = r"\A[A-Za-z0-9+/]++={0,2}\z"


def measure_travel_times(
    sightings: DataFrame, max_travel_time_s: float = 600.0
) -> DataFrame:
    """Aggregate the travel times between each device's consecutive sightings by ordered camera pair."""
    travel_time_s = seconds_between("before.event_time", "event_time")
    passages = (
        build_device_series(sightings.where(all_not_null("camera_id")), "camera_id")
        .scan(before=previous_row("camera_id", "event_time"))
        .rows.where(
            (col("before.camera_id") != col("camera_id"))
            & (travel_time_s > 0)
            & (travel_time_s <= max_travel_time_s)
        )
        .select("before.camera_id", "camera_id", travel_time_s)
        .toDF("from_camera", "to_camera", "seconds")
    )
    stats = min_median_max(passages, ["from_camera", "to_camera"], "seconds")
    return stats.withColumnsRenamed(
        {"n": "n_passages", "least": "min_s", "median": "median_s", "greatest": "max_s"}
    )


def decode_snapshots(sightings: DataFrame) -> DataFrame:
    """Decode each snapshot into ``image`` with its size and digest. These are null for missing or invalid Base64."""
    snapshot = col("snapshot_b64")
    is_base64 = (octet_length(snapshot) % 4 == 0) & snapshot.rlike(_BASE64_PATTERN)
    decoded = deduplicate_wide_records(
        sightings.where(all_not_null("camera_id")), "camera_id", snapshot
    ).select(
        "id",
        "camera_id",
        (snapshot.isNull() | (snapshot == "")).alias("is_missing"),
        when(is_base64, unbase64(snapshot)).alias("image"),
    )
    return decoded.withColumns(
        {"n_bytes": length("image"), "digest": sha2("image", 256)}
    )


def summarise_cameras(snapshots: DataFrame) -> DataFrame:
    """Aggregate the output of `decode_snapshots` per camera. A frozen camera has many images but few distinct ones."""
    return snapshots.groupBy("camera_id").agg(
        count_if("is_missing").alias("n_missing"),
        count_if(~col("is_missing") & col("digest").isNull()).alias("n_broken"),
        count("digest").alias("n_images"),
        count_distinct("digest").alias("n_distinct_images"),
        zeroifnull(F.sum("n_bytes")).alias("total_bytes"),
    )


@job
def camera_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, median and maximum travel time between cameras."""
    return measure_travel_times(read_table(spark, data_dir, "traffic_data"))


@job
def camera_snapshot_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshots as image bytes and report which cameras send corrupt or frozen images."""
    snapshots = decode_snapshots(read_table(spark, data_dir, "traffic_data"))
    return summarise_cameras(
        materialize_table(snapshots, new_run_path(spark, "snapshots"))
    )
