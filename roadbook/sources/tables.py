"""Read the Parquet tables in a data directory, each stored as a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from roadbook.records import RECORD_TYPES
from roadbook.workspace import is_file

SCHEMAS = {
    **{name: record.schema for name, record in RECORD_TYPES.items()},
    "topic_messages": (
        "topic string, partition_no bigint, offset_no bigint, appended_at timestamp, "
        "msg_key binary, msg_value binary"
    ),
    "track_points": (
        "track_id bigint, point_no bigint, device_id string, point_time timestamp, "
        "latitude double, longitude double, elevation double, speed double, step_km double"
    ),
    "gpx_files": "file_id bigint, device_id string, file_name string, uploaded_at timestamp, gpx_xml string",
    "api_responses": (
        "response_id bigint, device_id string, service string, requested_at timestamp, "
        "http_status int, body_json string"
    ),
    "geofences": "fence_id bigint, fence_name string, latitude double, longitude double, radius_km double",
}

# Approximate Parquet bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table using its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, keep_order: bool = False
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream.

    Rows in existing files may be in any order. Order-sensitive jobs should set ``keep_order``, which reads
    all pending files in a single micro-batch so the job can sort the rows.
    """
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name], keep_order)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, keep_order: bool = False
) -> DataFrame:
    """Read a Parquet directory or file as a stream; see `stream_table` for ``keep_order``."""
    if is_file(spark, path):
        # The streaming file source only accepts a single file as a glob pattern.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema)
    if not keep_order:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * cores)
    return reader.parquet(path)
