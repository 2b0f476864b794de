"""Publish track files to the position, weather and failures topics, one message per point.

Each file's points stay in a single ordered array until the messages are built, which avoids shuffling them.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    expr,
    format_string,
    get,
    inline,
    last,
    lead,
    lit,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from roadbook.functions.geodesy import (
    POSITION_COLUMNS,
    compass_point,
    position_from_struct,
)
from roadbook.functions.places import TEST_ZONE, Zone, on_globe
from roadbook.functions.values import all_not_null, deterministic_uuid
from roadbook.jobs import job
from roadbook.operators.lookup import lookup_join
from roadbook.operators.scans import rows_so_far
from roadbook.operators.throttle import throttle_array
from roadbook.plans.weather.hold import (
    CACHED_READING_COLS,
    REFRESH_INTERVAL,
    failed_refreshes,
    join_latest_responses,
    successful_response_columns,
)
from roadbook.plans.zones.suspensions import SUSPENSION_INTERVAL
from roadbook.records import FAILURES, GPS, WEATHER
from roadbook.sinks.messages import encode
from roadbook.sinks.tables import materialize_table
from roadbook.sources.brokers import Broker, FolderBroker
from roadbook.sources.gpx import RECORDER_NAMESPACE, read_tracks
from roadbook.sources.responses import SERVICES
from roadbook.sources.tables import read_table
from roadbook.workspace import new_run_path

# The incident type of every failure record, and the reasons for which a test drive is suspended.
SUSPENSION_TYPE = "Test Drive Suspension"
SUSPENSION_REASONS = (
    "Failure to stop",
    "Yield sign ignored",
    "Amber light not respected",
    "Pedestrian crossing not respected",
    "Wrong way taken",
)
MAX_FAULTS = 10

_FILE_KEYS = ["file_id", "device_id"]
_POINT_KEYS = ["file_id", "point_no"]


def publish_positions(
    files: DataFrame,
    broker: Broker,
    folder: str,
    topic: str = GPS.name,
    vehicle_type: str = "private",
    extension_namespace: str = RECORDER_NAMESPACE,
) -> DataFrame:
    """Publish a position fix for each valid timestamped point, with its heading from the previous point.

    Writes the run's ``tracks`` (including unreadable files) and a copy of its ``messages`` under ``folder``,
    and returns the messages.
    """
    tracks = _store_tracks_and_get_timed_points(
        read_tracks(
            files, ["point_time", *POSITION_COLUMNS, "speed"], extension_namespace
        ),
        folder,
    )
    filtered_tracks = tracks.withColumn("points", F.filter("points", on_globe))
    points = filtered_tracks.select(
        "*", posexplode_outer("points").alias("place", "point")
    ).where(all_not_null("place"))
    records = points.select(
        *_FILE_KEYS, "point.*", get("points", col("place") - 1).alias("before")
    ).withColumns(
        {
            "id": _point_uuid("position"),
            "event_time": col("point_time"),
            "direction": compass_point(
                position_from_struct("before"), POSITION_COLUMNS
            ),
            "vehicle_type": lit(vehicle_type),
        }
    )
    return _store_and_publish(
        encode(records, GPS).select(*_POINT_KEYS, "msg_key", "msg_value"),
        broker,
        topic,
        folder,
    )


def publish_weather(
    files: DataFrame,
    responses: DataFrame,
    broker: Broker,
    folder: str,
    topic: str = WEATHER.name,
    interval: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Publish forward-filled weather for each timestamped point, once its file has a reading from both services.

    Writes the run's ``tracks`` (including unreadable files), its ``failed_refreshes`` and a copy of its
    ``messages`` under ``folder``, and returns the messages.
    """
    tracks = _store_tracks_and_get_timed_points(
        read_tracks(files, ["point_time"]), folder
    )
    indexed_points = transform(
        "points", lambda point, index: point.withField("place", index)
    )
    refreshes = tracks.select(
        *_FILE_KEYS, inline(throttle_array(indexed_points, "point_time", interval))
    )
    refresh_results = join_latest_responses(refreshes, responses, _POINT_KEYS)
    materialize_table(failed_refreshes(refresh_results), f"{folder}/failed_refreshes")

    slice_length = coalesce("next_place", size("points")) - col("place")
    records = (
        lookup_join(
            tracks, _build_weather_intervals_by_file(refresh_results), ["file_id"]
        )
        .select(*_FILE_KEYS, "points", inline("holds"))
        .select(
            *_FILE_KEYS,
            *SERVICES,
            inline(F.slice("points", col("place") + 1, slice_length)),
        )
        .select(
            *_POINT_KEYS,
            "device_id",
            col("point_time").alias("event_time"),
            *CACHED_READING_COLS,
        )
    )
    value_cols = records.drop(*_POINT_KEYS, "device_id").columns
    return _store_and_publish(
        encode(records, WEATHER).select(
            *_POINT_KEYS, "msg_key", *value_cols, "msg_value"
        ),
        broker,
        topic,
        folder,
    )


def publish_failure_records(
    files: DataFrame,
    broker: Broker,
    folder: str,
    topic: str = FAILURES.name,
    zone: Zone = TEST_ZONE,
    interval: timedelta = SUSPENSION_INTERVAL,
) -> DataFrame:
    """Publish a failure record for each valid timestamped point, suspended or not. Each file is one test drive.

    Writes the run's ``tracks`` (including unreadable files) and a copy of its ``messages`` under ``folder``,
    and returns the messages.
    """
    tracks = _store_tracks_and_get_timed_points(
        read_tracks(files, ["point_time", *POSITION_COLUMNS]), folder
    )
    zone_points = expr(
        f"filter(points, point -> {zone.contains_sql(position_from_struct('point'))})"
    )
    with_suspensions = tracks.withColumn(
        "suspensions", throttle_array(zone_points, "point_time", interval)["point_no"]
    )
    points = with_suspensions.select(
        *_FILE_KEYS, "suspensions", inline(F.filter("points", on_globe))
    )

    records = build_failure_records(
        points.withColumn("suspended", array_contains("suspensions", col("point_no")))
    )
    columns = (
        *_POINT_KEYS,
        "device_id",
        "event_time",
        "suspended",
        "num_failures",
        "description",
    )
    return _store_and_publish(
        encode(records, FAILURES).select(*columns, "msg_key", "msg_value"),
        broker,
        topic,
        folder,
    )


def build_failure_records(points: DataFrame) -> DataFrame:
    """Add the failure record columns to points that have a ``suspended`` column.

    Track files do not include the examiner's verdict, so the reason and fault count are placeholders derived from
    a hash of the point's key. Like the IDs, they are deterministic across task retries and job reruns, which
    lets consumers of the topic deduplicate the messages.
    """
    point_hash = xxhash64(*_POINT_KEYS)
    n_faults = (pmod(point_hash, lit(MAX_FAULTS)) + 1).cast("int")
    reason = get(
        lit(list(SUSPENSION_REASONS)),
        pmod(F.hash(point_hash), lit(len(SUSPENSION_REASONS))),
    )
    return points.withColumns(
        {
            "id": _point_uuid("record"),
            "incident_id": _point_uuid("incident"),
            "incident_type": lit(SUSPENSION_TYPE),
            "event_time": col("point_time"),
            "location_json": struct(*POSITION_COLUMNS),
            "description": when(
                col("suspended"), format_string("%d suspensions: %s", n_faults, reason)
            ),
            "num_failures": when(col("suspended"), n_faults).otherwise(0),
        }
    )


def _build_weather_intervals_by_file(refresh_results: DataFrame) -> DataFrame:
    """Collect each file's refresh intervals and their forward-filled responses into the ``holds`` array.

    A file already fits in one row, so it is safe to collect its refreshes into one too.
    """
    window = Window.partitionBy("file_id").orderBy("place")
    filled_cols = {
        service: last(service, ignorenulls=True).over(rows_so_far(window))
        for service in SERVICES
    }
    return (
        refresh_results.select("file_id", "place", *successful_response_columns())
        .withColumns({**filled_cols, "next_place": lead("place").over(window)})
        .where(all_not_null(*SERVICES))
        .groupBy("file_id")
        .agg(
            sort_array(collect_list(struct("place", "next_place", *SERVICES))).alias(
                "holds"
            )
        )
    )


def _store_tracks_and_get_timed_points(tracks: DataFrame, folder: str) -> DataFrame:
    """Write the tracks to a table and return them with only their timestamped points."""
    timestamped_points = F.filter("points", lambda point: point.point_time.isNotNull())
    return materialize_table(tracks, f"{folder}/tracks").withColumn(
        "points", timestamped_points
    )


def _point_uuid(namespace: str) -> Column:
    return deterministic_uuid(
        namespace, "device_id", *_POINT_KEYS, unix_micros("point_time")
    )


def _store_and_publish(
    messages: DataFrame, broker: Broker, topic: str, folder: str
) -> DataFrame:
    """Write the messages to a table, then publish and return the stored copy."""
    stored_messages = materialize_table(messages, f"{folder}/messages")
    broker.publish(stored_messages, topic)
    return stored_messages


@job
def gpx_position_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the track files as position fixes, so that uploaded rides reach the same tables as live ones."""
    folder = new_run_path(spark, "position-publish")
    return publish_positions(
        read_table(spark, data_dir, "gpx_files"),
        FolderBroker(f"{folder}/topics"),
        folder,
    )


@job
def gpx_weather_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the track files, refresh weather and air quality every ten minutes, and publish a message per point."""
    folder = new_run_path(spark, "weather-publish")
    files = read_table(spark, data_dir, "gpx_files")
    responses = read_table(spark, data_dir, "api_responses")
    return publish_weather(files, responses, FolderBroker(f"{folder}/topics"), folder)


@job
def gpx_suspension_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the track files, mark suspensions in the test zone, and publish a failure record per point."""
    folder = new_run_path(spark, "suspension-publish")
    return publish_failure_records(
        read_table(spark, data_dir, "gpx_files"),
        FolderBroker(f"{folder}/topics"),
        folder,
    )
