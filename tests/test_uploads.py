"""Tests for GPX upload jobs, checked against a reference that parses each file point by point."""

import json
import math
import re
import uuid
from datetime import UTC, datetime, timedelta

from roadbook.functions.places import TEST_ZONE
from roadbook.plans.uploads.files import (
    gpx_load_points,
    gpx_point_count,
    gpx_repeated_uploads,
    gpx_unreadable_files,
    load_points,
)
from roadbook.plans.uploads.publish import (
    SUSPENSION_REASONS,
    gpx_suspension_publish,
    publish_positions,
    publish_weather,
)
from roadbook.records import GPS, WEATHER
from roadbook.sources.brokers import FolderBroker
from roadbook.sources.gpx import count_track_points, read_gpx_folder
from roadbook.sources.tables import read_table
from roadbook.sql_files import expand_shared_ctes
from roadbook.streaming.ingest import ingest_topic
from tests import brute_force
from tests.helpers import (
    START_TIME,
    assert_same_rows,
    collect_dicts,
    group_rows,
    has_valid_coordinates,
    load_rows,
    run_sql,
    collect_tuples,
)

POINT_COLUMNS = ("point_time", "latitude", "longitude", "elevation", "speed", "step_km")
READING_COLUMNS_BY_SERVICE = {
    "weather": ("temperature", "weather_condition", "wind_speed", "humidity"),
    "air": ("air_quality_index",),
}

# Synthetic GPX file covering edge cases that recorders and editors produce.
EDGE_CASE_GPX = """<?xml version="1.0" encoding="ISO-8859-1"?>
<g:gpx xmlns:g="urn:track" xmlns:r="urn:recorder" xmlns:s="urn:sensor">
  <g:wpt lat="1" lon="1"/><!-- <g:trkpt lat="2" lon="2"/> -->
  <g:trk><g:name>Café</g:name><g:trkseg/><g:trkseg>
    <g:trkpt lon="-4.5" lat="36.5"><g:ele> 12 </g:ele><g:time>
      2024-05-06T12:00:00.00000+02:00
    </g:time><g:extensions>
      <s:speed>1</s:speed><s:box><r:speed>2</r:speed></s:box><r:speed>3</r:speed><r:speed>4</r:speed>
      <length xmlns="urn:recorder"><![CDATA[0.5]]></length>
    </g:extensions></g:trkpt>
  </g:trkseg></g:trk>
  <trk><trkseg><trkpt lat="north"><extensions><r:speed>n/a</r:speed></extensions></trkpt></trkseg></trk>
</g:gpx>"""


def load_files_with_points(data_dir):
    return [
        (file, brute_force.parse_gpx_points(file["gpx_xml"]))
        for file in load_rows(data_dir, "gpx_files")
    ]


def test_loaded_points_match_reference_parser(spark, data_dir):
    expected = [
        (
            file["file_id"],
            point["point_no"],
            file["device_id"],
            *(point[column] for column in POINT_COLUMNS),
        )
        for file, points in load_files_with_points(data_dir)
        for point in points or []
    ]
    assert_same_rows(gpx_load_points(spark, data_dir), expected)


def test_counts_points_and_reports_unreadable_files(spark, large_dir):
    counts = {
        file["file_id"]: (
            None
            if points is None
            else sum(p["namespace"] == "http://gpx.example/1/1" for p in points)
        )
        for file, points in load_files_with_points(large_dir)
    }
    assert {None, 0} < set(counts.values())
    assert_same_rows(
        gpx_point_count(spark, large_dir).drop("file_name"), counts.items()
    )
    unreadable = [(file_id,) for file_id, count in counts.items() if count is None]
    assert_same_rows(
        gpx_unreadable_files(spark, large_dir).select("file_id"), unreadable
    )


def test_reads_folder_with_edge_case_and_malformed_files(spark, tmp_path):
    folder = tmp_path / "uploads" / "unit 1"
    folder.mkdir(parents=True)
    (folder / "first ride.gpx").write_bytes(EDGE_CASE_GPX.encode("latin-1"))
    (folder / "cut off.GPX").write_bytes(EDGE_CASE_GPX.encode("latin-1")[:-3])
    (folder / "notes.txt").write_text("no track")
    files = read_gpx_folder(spark, str(tmp_path / "uploads"))

    points = load_points(
        files, str(tmp_path / "table"), extension_namespace="urn:recorder"
    )
    expected = [
        (0, "unit 1", START_TIME, 36.5, -4.5, 12.0, 3.0, 0.5),
        (1, "unit 1", *[None] * 6),
    ]
    assert_same_rows(points.drop("file_id"), expected)
    assert (
        "line 13"
        in spark.read.parquet(str(tmp_path / "table" / "content=unreadable"))
        .first()
        .error
    )
    counts = count_track_points(files, namespace="urn:track").select(
        "file_name", "n_points"
    )
    assert_same_rows(counts, [("first ride.gpx", 1), ("cut off.GPX", None)])


def test_detects_duplicate_uploads(spark, large_dir):
    rides = [
        {
            **file,
            "n_points": len(points),
            "ride": str(
                [[point[column] for column in POINT_COLUMNS[:3]] for point in points]
            ),
        }
        for file, points in load_files_with_points(large_dir)
        if points
    ]
    expected = [
        (
            duplicate["file_id"],
            original["file_id"],
            duplicate["n_points"],
            duplicate["gpx_xml"] == original["gpx_xml"],
        )
        for original, *duplicates in group_rows(
            rides, "ride", "uploaded_at", "file_id"
        ).values()
        for duplicate in duplicates
    ]
    assert {same_text for *_, same_text in expected} == {True, False}
    assert_same_rows(gpx_repeated_uploads(spark, large_dir), expected)


def test_published_positions_can_be_ingested(spark, sample_dir, tmp_path):
    def get_compass_direction(previous, point):
        east = (point["longitude"] - previous["longitude"]) * math.cos(
            math.radians(previous["latitude"])
        )
        north = point["latitude"] - previous["latitude"]
        threshold = math.hypot(east, north) * math.sin(math.pi / 8)
        components = {"North": north, "South": -north, "East": east, "West": -east}
        return (
            "-".join(name for name, length in components.items() if length > threshold)
            or None
        )

    expected = []
    for file, points in load_files_with_points(sample_dir):
        valid_points = [
            point
            for point in points or []
            if point["point_time"] and has_valid_coordinates(point)
        ]
        for previous, point in zip(valid_points[:1] + valid_points, valid_points):
            motion = (
                point["speed"],
                get_compass_direction(previous, point),
                point["latitude"],
                point["longitude"],
            )
            expected.append(
                (file["device_id"], point["point_time"], *motion, "training")
            )

    broker = FolderBroker(str(tmp_path / "topics"))
    publish_positions(
        read_table(spark, sample_dir, "gpx_files"),
        broker,
        str(tmp_path),
        vehicle_type="training",
    )
    fixes = ingest_topic(spark, broker, GPS, str(tmp_path)).catch_up()
    assert_same_rows(fixes.drop("id"), expected)
    assert fixes.select("id").distinct().count() == len(expected)


def test_weather_is_refreshed_forward_filled_published_and_ingested(
    spark, data_dir, tmp_path
):
    responses = run_sql(
        data_dir, expand_shared_ctes("WITH $service_answers FROM service_answers")
    ).to_pylist()
    responses = group_rows(responses, "device_id", "requested_at", "response_id")
    expected, expected_failures = [], []
    for file, points in load_files_with_points(data_dir):
        timed_points = [point for point in points or [] if point["point_time"]]
        last_readings = {}
        refresh_points = brute_force.throttle_points(
            timed_points, timedelta(minutes=10)
        )
        for point in timed_points:
            prior_responses = [
                r
                for r in responses.get(file["device_id"], [])
                if r["requested_at"] <= point["point_time"]
            ]
            for service in (
                READING_COLUMNS_BY_SERVICE if point in refresh_points else ()
            ):
                latest = [
                    {},
                    *(
                        response
                        for response in prior_responses
                        if response["service"] == service
                    ),
                ][-1]
                if latest.get("succeeded"):
                    last_readings[service] = [
                        latest[column] for column in READING_COLUMNS_BY_SERVICE[service]
                    ]
                else:
                    expected_failures.append(
                        (
                            file["file_id"],
                            point["point_no"],
                            service,
                            latest.get("http_status"),
                        )
                    )
            if len(last_readings) == 2:
                payload = (
                    file["device_id"],
                    point["point_time"],
                    *last_readings["weather"],
                    *last_readings["air"],
                )
                expected.append((file["file_id"], point["point_no"], *payload))

    broker = FolderBroker(str(tmp_path / "topics"))
    files_df = read_table(spark, data_dir, "gpx_files")
    responses_df = read_table(spark, data_dir, "api_responses")
    assert_same_rows(
        publish_weather(files_df, responses_df, broker, str(tmp_path)).drop(
            "msg_value"
        ),
        expected,
    )
    failures_df = spark.read.parquet(str(tmp_path / "failed_refreshes"))
    assert_same_rows(
        failures_df.select("file_id", "point_no", "service", "http_status"),
        expected_failures,
    )
    assert_same_rows(
        ingest_topic(spark, broker, WEATHER, str(tmp_path)).catch_up(),
        [row[2:] for row in expected],
    )


def test_emits_failure_record_per_valid_point_and_flags_suspensions(spark, sample_dir):
    def is_in_zone(point):
        centre = (TEST_ZONE.latitude, TEST_ZONE.longitude)
        return (
            brute_force.short_distance_m(point["latitude"], point["longitude"], *centre)
            <= 1000
        )

    expected = {}
    for file, points in load_files_with_points(sample_dir):
        valid_points = [
            point
            for point in points or []
            if point["point_time"] and has_valid_coordinates(point)
        ]
        suspensions = brute_force.throttle_points(
            list(filter(is_in_zone, valid_points)), timedelta(minutes=5)
        )
        expected |= {
            (file["file_id"], point["point_no"]): (file, point, point in suspensions)
            for point in valid_points
        }

    records = collect_dicts(gpx_suspension_publish(spark, sample_dir))
    assert (
        len({uuid.UUID(record["msg_key"]) for record in records})
        == len(records)
        == len(expected)
    )
    assert any(record["suspended"] for record in records)
    for record in records:
        file, point, is_suspended = expected[record["file_id"], record["point_no"]]
        num_failures = record["num_failures"]
        description = record["description"]
        payload = json.loads(record["msg_value"])
        assert record["suspended"] == is_suspended
        if is_suspended:
            assert 1 <= num_failures <= 10
            assert re.fullmatch(
                f"{num_failures} suspensions: ({'|'.join(SUSPENSION_REASONS)})",
                description,
            )
        else:
            assert (num_failures, description) == (0, None)
        assert uuid.UUID(payload.pop("incidentId")) != uuid.UUID(record["msg_key"])
        assert (
            datetime.fromisoformat(payload.pop("timestamp")).replace(tzinfo=UTC)
            == point["point_time"]
        )
        assert payload == {
            "id": record["msg_key"],
            "deviceId": file["device_id"],
            "type": "Test Drive Suspension",
            "location": {
                "latitude": point["latitude"],
                "longitude": point["longitude"],
            },
            "description": description,
            "num_failures": num_failures,
        }
    assert sorted(collect_tuples(gpx_suspension_publish(spark, sample_dir))) == sorted(
        tuple(r.values()) for r in records
    )
