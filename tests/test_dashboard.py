"""Test delivery of JSON batches to the dashboard."""

import json
import math
import time
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from roadbook.functions.json_text import flatten_location
from roadbook.plans.dashboard.end_to_end import refresh_dashboard
from roadbook.plans.dashboard.push import (
    dashboard_push,
    device_payload_batches,
    push_table,
)
from roadbook.sinks.receivers import (
    EndpointReceiver,
    FolderReceiver,
    Pace,
    make_http_sender,
)
from roadbook.sources.brokers import FolderBroker
from roadbook.sources.tables import read_table
from roadbook.sql_files import load_sql
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    group_rows,
    load_rows,
    collect_tuples,
)


def test_every_row_is_delivered_once_in_full_batches(spark, data_dir):
    received = collect_tuples(dashboard_push(spark, data_dir))
    rows = collect_dicts(flatten_location(read_table(spark, data_dir, "vehicle_data")))
    expected = [
        {
            **row,
            "speed": row["speed"] if math.isfinite(row["speed"] or 0) else None,
        }.values()
        for row in rows
    ]
    assert_same_rows([record[1:] for record in received], expected, tolerance=0)
    assert Counter(record[0] for record in received) == Counter(
        index // 10 for index in range(len(rows))
    )


def test_failed_batch_is_retried_and_logged_without_blocking_others(spark, tmp_path):
    attempts_path = tmp_path / "attempts"

    def send(payload):
        with attempts_path.open("a") as file:
            file.write(f"{time.monotonic()} {json.loads(payload)[0]['id']}\n")
        if {"id": 15} in json.loads(payload):
            raise OSError("refused")

    receiver = EndpointReceiver(send, Pace(batches_per_s=10), attempts=2)
    log_df = push_table(
        spark.range(0, 34, numPartitions=5), receiver, str(tmp_path / "log")
    )
    expected = [
        (0, 10, True, None),
        (1, 10, False, "OSError: refused"),
        (2, 10, True, None),
        (3, 4, True, None),
    ]
    assert_same_rows(log_df, expected)
    times, first_ids = zip(
        *(line.split() for line in attempts_path.read_text().splitlines())
    )
    assert sorted(map(int, first_ids)) == [0, 10, 10, 20, 30]
    assert float(times[-1]) - float(times[0]) >= 4 * 0.05


def test_rate_limit_is_shared_across_connections(spark, tmp_path):
    def send(payload):
        with (tmp_path / "times").open("a") as file:
            file.write(f"{time.monotonic()}\n")

    push_table(
        spark.range(240),
        EndpointReceiver(send, Pace(batches_per_s=10, connections=4)),
        str(tmp_path / "log"),
    )
    times = sorted(map(float, (tmp_path / "times").read_text().split()))
    assert len(times) == 24 and times[-1] - times[0] >= 1.95


def test_payload_is_posted_as_json(monkeypatch, tmp_path):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(
            (
                request.get_method(),
                request.full_url,
                request.data,
                request.get_header("Content-type"),
            )
        )
        return (tmp_path / "response").open("w")

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    make_http_sender("https://dashboard.invalid/rows")('["é"]')
    assert requests == [
        ("POST", "https://dashboard.invalid/rows", '["é"]'.encode(), "application/json")
    ]


def test_device_payloads_contain_records_in_order(spark, data_dir):
    records = {row["id"]: row for row in load_rows(data_dir, "vehicle_data")}.values()
    valid_records = [
        row
        for row in records
        if None not in (row["id"], row["device_id"], row["event_time"])
    ]
    expected = {
        (device, start // 10): rows[start : start + 10]
        for device, rows in group_rows(
            valid_records, "device_id", "event_time", "id"
        ).items()
        for start in range(0, len(rows), 10)
    }
    batches = collect_dicts(device_payload_batches(spark, data_dir))
    assert len(batches) == len(expected)
    for batch in batches:
        rows, payload = expected[batch["device_id"], batch["batch_no"]], json.loads(
            batch["payload"]
        )
        times = [row["event_time"] for row in rows]
        assert (batch["n_records"], batch["first_time"], batch["last_time"]) == (
            len(rows),
            times[0],
            times[-1],
        )
        assert (
            batch["record_ids"].split(",")
            == [row["id"] for row in rows]
            == [record["id"] for record in payload]
        )
        assert [
            datetime.fromisoformat(record["event_time"]) for record in payload
        ] == times
        assert set(payload[0]) == set(rows[0]) - {"location_json"} | {
            "latitude",
            "longitude",
        }


def test_repeated_refresh_stores_no_duplicates_and_delivers_all_rows(
    spark, sample_dir, tmp_path
):
    for name in ("first", "second"):
        receiver = FolderReceiver(str(tmp_path / name))
        refreshed_df = refresh_dashboard(
            spark, FolderBroker.in_data_folder(sample_dir), str(tmp_path), receiver
        )
    received_df = receiver.records(spark, refreshed_df.schema)
    assert_matches_sql(
        received_df.drop("batch_no"), sample_dir, load_sql("topic_to_dashboard")
    )
    assert received_df.groupBy("batch_no").count().agg(F.max("count")).first()[0] == 10
