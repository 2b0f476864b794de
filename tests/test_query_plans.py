"""Test the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from roadbook.jobs import all_jobs
from roadbook.plans.cameras.sightings import decode_snapshots
from roadbook.sources.tables import read_table


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job_name):
        all_jobs()[job_name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, node_name):
    return len(re.findall(rf"(?m)^\(\d+\) {node_name}\b", plan))


def test_geofence_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("geofence_points")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(latitude,36\.69.*LessThanOrEqual\(longitude,-4\.45",
        plan,
    )
    assert "elevation" not in plan


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("geofence_points", 0),
        ("vehicle_dashboard_rows", 0),
        ("next_point_gap", 1),
        ("track_summary", 1),
        ("harsh_manoeuvres", 1),
        ("track_resample", 1),
        ("track_smooth", 1),
        ("track_simplify", 1),
        ("weather_refresh_points", 1),
        ("track_stops", 1),
        ("track_position_jumps", 1),
        ("device_trips", 1),
        ("device_payload_batches", 1),
        ("air_quality_exposure", 1),
        ("incident_lifecycle", 1),
    ],
)
def test_ordered_steps_share_one_shuffle(plan_of, name, n_shuffles):
    plan = plan_of(name)
    assert count_nodes(plan, "Exchange") == n_shuffles
    assert count_nodes(plan, "Scan parquet") == 1


@pytest.mark.parametrize(
    ("name", "n_tables"), [("next_point_gap", 1), ("gps_with_weather", 2)]
)
def test_slicing_skewed_keys_adds_no_shuffle(
    plan_of, small_key_rows, spark, name, n_tables
):
    small_key_rows(50)
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        plan = plan_of(name)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert "_slice" in plan
    assert (count_nodes(plan, "Exchange"), count_nodes(plan, "Scan parquet")) == (
        1,
        n_tables,
    )


@pytest.mark.parametrize(
    "name", ["late_message_audit", "response_failure_report", "topic_schema_drift"]
)
def test_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_distance_join_uses_equi_join(plan_of):
    assert not re.search("Cartesian|NestedLoop", plan_of("incident_nearby_devices"))


def test_profile_shuffles_single_values_instead_of_full_rows(plan_of):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\), ENSURE", plan_of("stored_table_profile")
    )
    assert max(len(key.split(", ")) for key in shuffle_keys) == 2


def test_only_snapshots_with_duplicate_ids_are_shuffled(spark, sample_dir, capsys):
    decode_snapshots(read_table(spark, sample_dir, "traffic_data")).explain("formatted")
    plan = capsys.readouterr().out
    assert re.findall(r"hashpartitioning\((\w+)#\d+, \d+\), ENSURE", plan) == ["id"]
    assert re.search(r"(?s)- Exchange \(\d+\).*BroadcastHashJoin LeftSemi", plan)
