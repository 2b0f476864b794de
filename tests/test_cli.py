"""End-to-end CLI tests, from GPX ingestion to dashboard delivery."""

import json

import pytest

from roadbook.cli import main
from roadbook.jobs import all_jobs
from roadbook.plans.storage.compaction import read_compacted
from roadbook.plans.uploads.files import gpx_load_points
from roadbook.records import GPS
from roadbook.sources.tables import read_table
from roadbook.streaming.live import LIVE_TABLES
from tests.helpers import assert_same_rows, load_rows, collect_tuples


@pytest.fixture
def command(spark, sample_dir, tmp_path, capsys):
    """Provide a CLI runner that expands the TMP and SAMPLE directory placeholders and returns captured stdout."""
    for gpx_file in load_rows(sample_dir, "gpx_files"):
        device_dir = tmp_path / "gpx" / gpx_file["device_id"]
        device_dir.mkdir(parents=True, exist_ok=True)
        (device_dir / f"{gpx_file['file_id']}.gpx").write_text(
            gpx_file["gpx_xml"], encoding="utf-8"
        )

    def run_command(command_line):
        main(
            [
                arg.replace("TMP", str(tmp_path)).replace("SAMPLE", sample_dir)
                for arg in command_line.split()
            ],
            spark,
        )
        return capsys.readouterr().out

    return run_command


def test_list_prints_one_line_per_job(command):
    lines = command("list").splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_runs_job_by_name(spark, command, tmp_path):
    command("run vehicle_preview --data SAMPLE --out TMP/preview")
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 10


def test_gpx_to_dashboard_end_to_end(spark, sample_dir, command, tmp_path):
    command(
        "send-weather --gpx TMP/gpx --data SAMPLE --topic-folder TMP/topics --out TMP/weather"
    )
    command(
        "send-failures --gpx TMP/gpx --topic-folder TMP/topics --topic exams --radius-km 300 --out TMP/exams"
    )
    table_args = "--data TMP/lake --tables weather_data failures_data"
    command(
        f"ingest --topic-folder TMP/topics --topic failures_data exams {table_args}"
    )
    command(f"register --database school {table_args}")
    command("push --table school.failures_data --folder TMP/dashboard --log TMP/log")

    assert (
        spark.table("school.weather_data").count()
        == all_jobs()["gpx_weather_publish"](spark, sample_dir).count()
    )
    payloads = collect_tuples(
        spark.read.parquet(str(tmp_path / "dashboard" / "*")).select("payload")
    )
    received = [record for (payload,) in payloads for record in json.loads(payload)]
    assert (
        len(received)
        == spark.read.parquet(str(tmp_path / "exams" / "messages")).count()
    )
    assert any(
        record["num_failures"] and record["latitude"] > 36.9 for record in received
    )


def test_loads_tracks_and_counts_points(command):
    assert "step_km" in command(
        "load-tracks --gpx TMP/gpx --device one --out TMP/points"
    )
    assert "n_points" in command(
        "count-points --gpx TMP/gpx --namespace http://gpx.example/1/1"
    )


def test_incremental_ingest_loads_each_track_file_once(
    spark, sample_dir, command, tmp_path
):
    point_counts = collect_tuples(
        gpx_load_points(spark, sample_dir).groupBy("file_id").count().drop("file_id")
    )
    command("ingest-tracks --gpx TMP/gpx --data TMP/lake")
    (tmp_path / "gpx" / "late upload.gpx").write_text(
        '<gpx><trk><trkseg><trkpt lat="1" lon="2"/></trkseg></trk></gpx>'
    )
    command("ingest-tracks --gpx TMP/gpx --data TMP/lake")
    summaries_df = all_jobs()["track_summary"](spark, str(tmp_path / "lake"))
    assert_same_rows(summaries_df.select("n_points"), [*point_counts, (1,)])


def test_replayed_positions_appear_in_live_and_compacted_tables(
    spark, command, tmp_path
):
    command("send-positions --gpx TMP/gpx --topic-folder TMP/topics --out TMP/fixes")
    command("ingest --topic-folder TMP/topics --data TMP/lake --tables gps_data")
    gps_df = read_table(spark, str(tmp_path / "lake"), "gps_data")

    command("watch positions --data TMP/lake --state TMP/map")
    command("show positions --data TMP/lake --state TMP/map --out TMP/now")
    latest_times_df = gps_df.groupBy("device_id").agg({"event_time": "max"})
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "now")).select("device_id", "event_time"),
        latest_times_df,
    )

    command("compact --data TMP/lake --into TMP/compact")
    assert_same_rows(
        read_compacted(spark, str(tmp_path / "compact"), GPS).drop("event_date"), gps_df
    )


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_watch_populates_live_table(spark, command, tmp_path, name):
    command(f"watch {name} --data SAMPLE --state TMP/state")
    command(f"show {name} --data SAMPLE --state TMP/state --out TMP/now")
    assert spark.read.parquet(str(tmp_path / "now")).count() > 0


def test_push_new_skips_already_delivered_records(spark, sample_dir, command, tmp_path):
    for _ in range(2):
        command("push-new --data SAMPLE --folder TMP/dashboard --state TMP/state")
    n_received = (
        spark.read.parquet(str(tmp_path / "dashboard" / "*"))
        .groupBy()
        .sum("n_records")
        .first()[0]
    )
    assert n_received == sum(
        row["id"] is not None for row in load_rows(sample_dir, "vehicle_data")
    )


def test_send_positions_reads_speed_from_custom_extension_namespace(
    spark, command, tmp_path
):
    point_xml = '<time>2024-05-06T10:00:00Z</time><extensions><speed xmlns="urn:other">12.5</speed></extensions>'
    (tmp_path / "a.gpx").write_text(
        f'<gpx><trk><trkseg><trkpt lat="1" lon="2">{point_xml}</trkpt></trkseg></trk></gpx>'
    )
    command(
        "send-positions --gpx TMP/a.gpx --extension-namespace urn:other --topic-folder TMP/topics --out TMP/out"
    )
    assert (
        json.loads(spark.read.parquet(str(tmp_path / "topics")).first().msg_value)[
            "speed"
        ]
        == 12.5
    )


def test_monitor_ingests_idempotently_and_delivers_all_records_each_run(
    spark, command, tmp_path
):
    row_counts = []
    for _ in range(2):
        command(
            "monitor --topic-folder SAMPLE/topic_messages.parquet --state TMP/state --folder TMP/board --rate 50"
        )
        row_counts.append(spark.table("training.failures_data").count())
    first_delivery, second_delivery = (
        collect_tuples(spark.read.parquet(str(delivery_dir)))
        for delivery_dir in (tmp_path / "board").iterdir()
    )
    assert (
        row_counts[0] == row_counts[1] > 0
        and sorted(first_delivery) == sorted(second_delivery) != []
    )


def test_archives_rows_before_cutoff_date(spark, command):
    command(
        "archive --data SAMPLE --tables gps_data --into TMP/tiers --before 2024-05-08 --database depot"
    )
    assert (
        str(spark.sql("SELECT max(event_date) FROM depot.gps_data_archive").first()[0])
        == "2024-05-07"
    )
