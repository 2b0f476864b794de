"""Test streaming queries on incremental input, restarting after each input batch and replaying one micro-batch."""

import json
import random
import shutil
from collections import defaultdict
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error

from roadbook.plans.topics.publish import publish_records
from roadbook.records import GPS, WEATHER
from roadbook.sinks.receivers import EndpointReceiver, Pace
from roadbook.sources.brokers import FolderBroker
from roadbook.sources.tables import read_table, stream_table, table_path
from roadbook.sql_files import expand_shared_ctes, load_sql
from roadbook.streaming import (
    congestion,
    devices,
    forwarding,
    incidents,
    ingest,
    rides,
    uploads,
    windows,
)
from roadbook.streaming.live import LIVE_TABLES, Sources
from roadbook.streaming.runtime import append_to_table
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    at,
    load_rows,
    make_table,
    run_sql,
    collect_tuples,
)

N_WAVES = 3
SHUFFLED_TABLES = ()


class IncrementalTableFeed:
    """Copy source tables to a landing directory, one input batch (wave) at a time."""

    def __init__(self, source: str, folder: Path, order: tuple[str, ...], *tables: str):
        self.data_dir = str(folder)
        self.waves = defaultdict(list)
        for name in tables:
            rows = pq.read_table(table_path(source, name))
            rows = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))
            rows = (
                rows.sort_by([(column, "ascending") for column in order])
                if order
                else rows
            )
            batch_size = len(rows) // N_WAVES + 1
            self.waves[name] = [
                rows.slice(batch_no * batch_size, batch_size)[::-1]
                for batch_no in range(N_WAVES)
            ]

    def land(self, batch_no: int) -> None:
        for name, batches in self.waves.items():
            Path(table_path(self.data_dir, name)).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                batches[batch_no],
                f"{table_path(self.data_dir, name)}/wave-{batch_no}.parquet",
            )


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    last_commit = max((checkpoint / "commits").glob("[0-9]"))
    for file in last_commit.parent.iterdir():
        if file.name.lstrip(".").split(".")[0] == last_commit.name:
            file.unlink()


def run_incrementally(
    spark, feed: IncrementalTableFeed, build_stream, checkpoint: Path
):
    for batch_no in range(N_WAVES):
        feed.land(batch_no)
        result = build_stream(
            *(stream_table(spark, feed.data_dir, name) for name in feed.waves)
        ).catch_up()
        if batch_no == 1:
            delete_last_commit(checkpoint)
    return result


def test_weather_is_forward_filled_across_restarts(spark, awkward_dir, tmp_path):
    read_responses = partial(read_table, spark, awkward_dir, "api_responses")
    build_stream = partial(
        rides.enrich_with_weather, responses=read_responses, folder=str(tmp_path)
    )
    feed = IncrementalTableFeed(
        awkward_dir, tmp_path / "in", ("point_no",), "track_points"
    )
    result = run_incrementally(spark, feed, build_stream, tmp_path / "checkpoint")
    assert_matches_sql(result, awkward_dir, load_sql("stream_weather_hold"))


def test_running_stream_uses_new_api_responses(spark, tmp_path):
    def append_row(name, row):
        make_table(spark, name, [{"device_id": "a", **row}]).write.parquet(
            table_path(base_dir, name), "append"
        )

    def append_point_with_weather(point_no, seconds, temperature):
        weather = {
            "main": {"temp": temperature, "humidity": 1},
            "weather": [{"main": "Clear"}],
            "wind": {"speed": 1},
        }
        response = {
            "requested_at": at(seconds),
            "http_status": 200,
            "body_json": json.dumps(weather),
        }
        append_row(
            "api_responses", {"response_id": point_no, "service": "weather", **response}
        )
        append_row(
            "track_points",
            {"track_id": 1, "point_no": point_no, "point_time": at(seconds)},
        )

    base_dir = str(tmp_path)
    old_air_response = {
        "requested_at": at(-(10**7)),
        "body_json": '{"list": [{"main": {"aqi": 2}}]}',
    }
    append_row(
        "api_responses",
        {"response_id": -1, "service": "air", "http_status": 200, **old_air_response},
    )
    append_point_with_weather(0, 0, temperature=10)
    live_table = LIVE_TABLES["ride-weather"](
        Sources(spark, base_dir, FolderBroker(base_dir)), base_dir
    )
    query = live_table.start(every="1 second")
    try:
        query.processAllAvailable()
        append_point_with_weather(1, 600, temperature=30)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        live_table.read().select("point_no", "temperature", "air_quality_index"),
        [(0, 10.0, 2), (1, 30.0, 2)],
    )


def test_speed_windows_handle_out_of_order_events(spark, awkward_dir, tmp_path):
    def build_stream(messages):
        return windows.maintain_speed_windows(
            messages.where(col("topic") == GPS.name), str(tmp_path)
        )

    feed = IncrementalTableFeed(
        awkward_dir, tmp_path / "in", SHUFFLED_TABLES, "topic_messages"
    )
    result = run_incrementally(spark, feed, build_stream, tmp_path / "checkpoint")
    assert_matches_sql(result, awkward_dir, load_sql("stream_speed_windows"))


def test_congestion_alert_is_raised_updated_and_retracted(spark, tmp_path):
    location = {"latitude": 36.715, "longitude": -4.465}
    broker = FolderBroker(str(tmp_path / "topics"))
    history_rows = [
        {
            "id": str(n),
            "device_id": "old",
            "event_time": at(-n),
            "speed": 40.0,
            **location,
        }
        for n in range(20)
    ]

    def publish_and_get_alerts(*fixes):
        rows = [
            {
                "id": id_,
                "device_id": id_[0],
                "event_time": at(s),
                "speed": kmh,
                **location,
            }
            for id_, s, kmh in fixes
        ]
        publish_records(make_table(spark, GPS.name, rows), GPS, broker)
        messages = broker.subscribe(spark, [GPS.name])
        history = make_table(spark, GPS.name, history_rows)
        return collect_tuples(
            congestion.alert_on_congestion(messages, history, str(tmp_path)).catch_up()
        )

    assert publish_and_get_alerts(
        ("a1", 0, 5.0), ("b1", 899, 15.0), ("c1", 900, 0.0)
    ) == [(3671, -447, at(0), 2, 10.0, 40.0)]
    assert publish_and_get_alerts(("a1", 0, 5.0), ("a2", 9, 25.0)) == [
        (3671, -447, at(0), 2, 15.0, 40.0)
    ]
    assert publish_and_get_alerts(("c2", 1, 35.0)) == []


def test_inactivity_alert_fires_once_without_new_events_from_device(spark, tmp_path):
    def append_and_get_alerts(*events):
        rows = [
            {"device_id": device, "event_time": at(seconds)}
            for device, seconds in events
        ]
        make_table(spark, GPS.name, rows).write.mode("append").parquet(
            table_path(str(tmp_path), GPS.name)
        )
        fixes = stream_table(spark, str(tmp_path), GPS.name, keep_order=True)
        return collect_tuples(
            devices.alert_on_inactivity(fixes, str(tmp_path)).catch_up()
        )

    assert append_and_get_alerts(("a", 0), ("b", 300)) == []
    assert append_and_get_alerts(("b", 300.000001)) == [("a", at(0), at(300))]
    assert append_and_get_alerts(("a", 500)) == [("a", at(0), at(300))]


def test_late_gps_fix_updates_accident_speeds_across_midnight(spark, tmp_path):
    base_dir = str(tmp_path)

    def append_and_get_metrics(name, **row):
        make_table(spark, name, [{"device_id": "a", **row}]).write.mode(
            "append"
        ).parquet(table_path(base_dir, name))
        reports, fixes = (
            stream_table(spark, base_dir, table)
            for table in ("emergency_data", GPS.name)
        )
        speeds = incidents.measure_speed_before_accidents(
            reports, fixes, base_dir
        ).catch_up()
        return collect_tuples(speeds.select("n_fixes", "max_speed", "last_speed"))

    midnight = 14 * 3600
    accident = {"incident_type": "Accident", "incident_status": "Active"}
    Path(table_path(base_dir, GPS.name)).mkdir()
    assert append_and_get_metrics(
        "emergency_data", id="r", event_time=at(midnight + 60), **accident
    ) == [(0, None, None)]
    assert append_and_get_metrics(
        GPS.name, id="1", event_time=at(midnight - 60), speed=80.0
    ) == [(1, 80.0, 80.0)]
    assert append_and_get_metrics(
        GPS.name, id="2", event_time=at(midnight + 30), speed=20.0
    ) == [(2, 80.0, 20.0)]


def test_messages_are_deduplicated_across_restarts(spark, awkward_dir, tmp_path):
    def build_stream(messages):
        return forwarding.store_distinct_messages(
            messages.where(col("topic") != WEATHER.name), str(tmp_path)
        )

    feed = IncrementalTableFeed(
        awkward_dir, tmp_path / "in", SHUFFLED_TABLES, "topic_messages"
    )
    deduplicated = run_incrementally(spark, feed, build_stream, tmp_path / "checkpoint")
    deduplicated = collect_tuples(
        deduplicated.select("topic", "id", "partition_no", "offset_no", "msg_value")
    )
    statement = """
        WITH $message_bodies SELECT topic, body ->> 'id', partition_no, offset_no, msg_value
        FROM message_bodies WHERE topic <> 'weather_data' AND json_type(body, 'id') = 'VARCHAR'
    """
    published = collect_tuples(run_sql(awkward_dir, expand_shared_ctes(statement)))
    assert set(deduplicated) < set(published)
    assert sorted(message[:2] for message in deduplicated) == sorted(
        {message[:2] for message in published}
    )


def test_riding_log_counts_each_file_exactly_once(spark, awkward_dir, tmp_path):
    daily_points = defaultdict(list)
    for file in load_rows(awkward_dir, "gpx_files"):
        for time in filter(
            None,
            (
                point["point_time"]
                for point in brute_force.parse_gpx_points(file["gpx_xml"]) or []
            ),
        ):
            daily_points[file["device_id"], time.date()].append((time, file["file_id"]))
    expected = [
        (*key, len({f for _, f in pts}), len(pts), min(pts)[0], max(pts)[0])
        for key, pts in daily_points.items()
    ]

    feed = IncrementalTableFeed(
        awkward_dir, tmp_path / "in", SHUFFLED_TABLES, "gpx_files"
    )
    build_stream = partial(uploads.keep_riding_log, folder=str(tmp_path))
    assert_same_rows(
        run_incrementally(spark, feed, build_stream, tmp_path / "checkpoint"), expected
    )


def test_ingest_keeps_late_messages_and_writes_exactly_once(
    spark, awkward_dir, tmp_path
):
    feed = IncrementalTableFeed(
        awkward_dir, tmp_path / "in", SHUFFLED_TABLES, "topic_messages"
    )
    build_stream = partial(
        ingest.ingest_topic,
        spark,
        FolderBroker.in_data_folder(feed.data_dir),
        GPS,
        str(tmp_path),
    )
    run_incrementally(
        spark, feed, lambda _: build_stream(), tmp_path / "checkpoints" / GPS.name
    )
    assert (
        '"batchWatermarkMs":17'
        in (tmp_path / "checkpoints" / GPS.name / "offsets" / "2").read_text()
    )

    # Simulate an orphan file from an uncommitted micro-batch, then rerun with no new input.
    table_dir = Path(table_path(str(tmp_path), GPS.name))
    shutil.copy(next(table_dir.glob("*.parquet")), table_dir / "unfinished.parquet")
    assert_matches_sql(
        build_stream().catch_up(), awkward_dir, load_sql("ingest_gps_topic")
    )
    assert_matches_sql(
        read_table(spark, str(tmp_path), GPS.name),
        awkward_dir,
        load_sql("ingest_gps_topic"),
    )
    table_stream = stream_table(spark, str(tmp_path), GPS.name)
    table_copy = append_to_table(
        table_stream, str(tmp_path / "copy"), str(tmp_path / "copying")
    )
    assert_matches_sql(table_copy.catch_up(), awkward_dir, load_sql("ingest_gps_topic"))


def test_topic_failure_stops_all_long_running_ingest_queries(
    spark, sample_dir, tmp_path
):
    class FailingBroker(FolderBroker):
        def subscribe(self, spark, topics):
            messages = super().subscribe(spark, topics)
            return (
                messages.where(raise_error("topic is down").isNull())
                if topics == ["link_probe"]
                else messages
            )

    broker = FailingBroker.in_data_folder(sample_dir)
    with pytest.raises(StreamingQueryException, match="topic is down"):
        ingest.ingest_topics(
            spark,
            broker,
            str(tmp_path),
            topics={GPS.name: "link_probe"},
            every="1 second",
        )
    assert spark.streams.active == []


def test_failed_delivery_is_retried_without_resending_earlier_batches(
    spark, data_root, tmp_path
):
    outage_flag = tmp_path / "outage"
    received_file = tmp_path / "inbox"

    def send(payload):
        if outage_flag.exists():
            raise ConnectionError("dashboard is down")
        with received_file.open("a") as file:
            file.write(payload + "\n")

    def push_batch(batch_no):
        feed.land(batch_no)
        vehicles = stream_table(spark, feed.data_dir, "vehicle_data")
        return forwarding.push_new_records(
            vehicles, EndpointReceiver(send, Pace(1e6)), str(tmp_path)
        ).catch_up()

    feed = IncrementalTableFeed(
        str(data_root / "sf0.001"), tmp_path / "in", SHUFFLED_TABLES, "vehicle_data"
    )
    push_batch(0)
    outage_flag.touch()
    with pytest.raises(StreamingQueryException, match="dashboard is down"):
        push_batch(1)
    outage_flag.unlink()
    delivery_log = push_batch(2).select("micro_batch", "delivered").distinct()
    assert_same_rows(delivery_log, [(0, True), (1, False), (1, True), (2, True)])

    received_ids = [
        record["id"]
        for line in received_file.read_text().splitlines()
        for record in json.loads(line)
    ]
    assert sorted(received_ids) == sorted(
        pa.concat_tables(feed.waves["vehicle_data"])["id"].drop_null().to_pylist()
    )
