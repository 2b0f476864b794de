"""Loading, point counts and duplicate detection for uploaded track files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    sha2,
    size,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
)

from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.scans import aggregate_over_key
from roadbook.operators.series import Series
from roadbook.operators.sizing import ready_to_sample
from roadbook.sinks.tables import materialize_table
from roadbook.sources.gpx import (
    RECORDER_NAMESPACE,
    count_track_points,
    read_point_texts,
    read_points,
    cast_point_fields,
)
from roadbook.sources.tables import read_table
from roadbook.workspace import new_run_path

_FINGERPRINT_COLS = ("latitude", "longitude", "point_time")


def load_points(
    files: DataFrame, folder: str, extension_namespace: str = RECORDER_NAMESPACE
) -> DataFrame:
    """Write the files' points to a table and return them; ``point_no`` is zero-based within each file.

    Points go to the ``content=points`` partition. In the same pass, each malformed file is recorded
    with its ``error`` in the ``content=unreadable`` partition.
    """
    partition_value = when(all_not_null("error"), "unreadable").otherwise("points")
    parsed = read_points(files, extension_namespace).withColumn(
        "content", partition_value
    )
    return (
        materialize_table(parsed, folder, ["content"])
        .where(col("content") == "points")
        .drop("error", "content")
    )


def find_duplicate_uploads(files: DataFrame) -> DataFrame:
    """Find files whose positions and timestamps match an earlier upload. Digests are shuffled instead of contents."""

    def normalise_point(point: Column) -> Column:
        latitude, longitude, time = cast_point_fields(point, _FINGERPRINT_COLS).values()
        # Adding zero turns -0.0 into 0.0.
        return struct(latitude + 0.0, longitude + 0.0, unix_micros(time))

    uploads = files.select(
        "file_id", "uploaded_at", sha2("gpx_xml", 256).alias("text_digest"), "gpx_xml"
    )
    fingerprints = ready_to_sample(
        read_point_texts(uploads, _FINGERPRINT_COLS).select(
            "file_id",
            "uploaded_at",
            "text_digest",
            size("points").cast("bigint").alias("n_points"),
            sha2(to_json(transform("points", normalise_point)), 256).alias(
                "ride_digest"
            ),
        )
    ).where(col("n_points") > 0)
    first_upload = aggregate_over_key(
        F.min, struct("uploaded_at", "file_id", "text_digest")
    )
    with_original = (
        Series.of(fingerprints, ["ride_digest"], ["file_id"])
        .scan(original=first_upload)
        .rows
    )
    return with_original.where(col("file_id") != col("original.file_id")).select(
        "file_id",
        col("original.file_id").alias("original_file_id"),
        "n_points",
        (col("text_digest") == col("original.text_digest")).alias("same_text"),
    )


@job
def gpx_load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed points of all uploaded track files, in document order."""
    return load_points(
        read_table(spark, data_dir, "gpx_files"), new_run_path(spark, "track-points")
    )


@job
def gpx_point_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the track points in each file; the count is null if the file cannot be parsed."""
    files = read_table(spark, data_dir, "gpx_files").select(
        "file_id", "file_name", "gpx_xml"
    )
    return count_track_points(files).drop("error")


@job
def gpx_unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List uploads with malformed XML and the location of each error, so that riders can re-upload them."""
    return (
        count_track_points(read_table(spark, data_dir, "gpx_files"))
        .where(all_not_null("error"))
        .drop("n_points")
    )


@job
def gpx_repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate uploads of a ride, including re-exports, each with its original upload."""
    return find_duplicate_uploads(read_table(spark, data_dir, "gpx_files"))
