"""Test job boundary conditions on small synthetic inputs with hand-calculated results."""

from datetime import date

import pytest

from roadbook.jobs import all_jobs
from roadbook.sources.tables import table_path
from tests.helpers import assert_same_rows, at, make_table

MICROSECOND = 1e-6
MIDNIGHT = 14 * 3600
MONDAY = date(2024, 5, 6)
TUESDAY = date(2024, 5, 7)
# Length of 0.01 degrees of longitude at the equator.
STEP_KM = 1.1131949079
# The emoji sorts last by code point but would sort first by UTF-16 code unit.
LESSER, GREATER = "￿", "\U0001f6f5"
TIMESTAMP_COLUMNS = ("event_time", "point_time")


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that takes each table as a header followed by rows, with times as offsets in seconds."""

    def run_job(name, **tables):
        for table, (header, *rows) in tables.items():
            rows = (dict(zip(header.split(), row)) for row in rows)
            records = [
                row
                | {
                    key: at(row[key])
                    for key in TIMESTAMP_COLUMNS
                    if row.get(key) is not None
                }
                for row in rows
            ]
            make_table(spark, table, records).coalesce(1).write.parquet(
                table_path(str(tmp_path / name), table)
            )
        return all_jobs()[name](spark, str(tmp_path / name))

    return run_job


def test_gap_of_exactly_ten_minutes_does_not_end_trip(run):
    fixes = [
        "id device_id event_time latitude longitude speed",
        ("a", "d", 0, 0.0, 1.005, 10.0),
        ("b", "d", 600, 0.0, 1.015, -1.0),
        ("c", "d", 1200 + MICROSECOND, 0.0, 1.025, None),
    ]
    last_time = at(1200 + MICROSECOND)
    expected_trips = [
        ("d", 1, at(0), at(600), 2, STEP_KM, 10.0),
        ("d", 2, last_time, last_time, 1, 0.0, None),
    ]
    assert_same_rows(run("device_trips", gps_data=fixes), expected_trips)
    assert_same_rows(
        run("trip_origin_destination", gps_data=fixes), [(0, 100, 0, 101, 1, 1, 600.0)]
    )


def test_stop_of_exactly_thirty_seconds_is_detected(run):
    samples = [
        (0, 0.0),
        (10, -1.0),
        (30, 1.99),
        (31, 2.0),
        (40, 0.0),
        (70 - MICROSECOND, 0.0),
    ]
    points = ["track_id point_no latitude longitude point_time speed"]
    points += [
        (1, point_no, 1.0, 2.0, *sample) for point_no, sample in enumerate(samples)
    ]
    assert_same_rows(
        run("track_stops", track_points=points), [(1, 0, 2, 2, at(0), 30.0, 1.0, 2.0)]
    )


def test_gap_of_exactly_sixty_seconds_is_interpolated(run):
    points = ["track_id point_no point_time latitude longitude"]
    points += [
        (1, 0, 0, 0.0, 9.0),
        (1, 1, 0, 50.0, 9.0),
        (1, 2, 60, 6.0, 9.0),
        (1, 3, 120 + MICROSECOND, 7.0, 9.0),
    ]
    expected = [(1, at(10 * step), float(step), 9.0, 0 < step < 6) for step in range(7)]
    assert_same_rows(run("track_resample", track_points=points), expected)


def test_position_jump_requires_positive_time_delta_on_both_sides(run):
    samples = [(0, 1.0), (10, 1.01), (20, 1.0), (20, 1.01), (30, 1.0)]
    points = ["track_id point_no latitude point_time longitude"]
    points += [(1, point_no, 0.0, *sample) for point_no, sample in enumerate(samples)]
    assert_same_rows(
        run("track_position_jumps", track_points=points),
        [(1, 1, 360 * STEP_KM, 360 * STEP_KM)],
    )


def test_harsh_manoeuvre_includes_interval_of_exactly_five_seconds(run):
    samples = [(0, 0.0), (5, 54.0), (6, 72.0), (7, 61.41), (12 + MICROSECOND, 0.0)]
    points = [
        "track_id point_no point_time speed",
        *((1, point_no, *sample) for point_no, sample in enumerate(samples)),
    ]
    assert_same_rows(
        run("harsh_manoeuvres", track_points=points),
        [(1, 0, 2, "acceleration", at(0), 5.0)],
    )


def test_all_visits_are_counted_and_dwell_time_is_split_at_midnight(run):
    night = [
        (MIDNIGHT - 1800, 0.0),
        (-(10**9), 0.0),
        (MIDNIGHT + 7200, 0.0),
        (None, 0.0),
    ]
    morning = [
        (MIDNIGHT + 9060, 0.00898),
        (MIDNIGHT + 9000, 0.0),
        (MIDNIGHT + 9100, 0.00899),
        (None, 0.0),
    ]
    points = ["track_id point_no latitude point_time longitude"]
    for track_id, samples in enumerate([night, night, night, morning]):
        points += [
            (track_id, point_no, 0.0, *sample)
            for point_no, sample in enumerate(samples)
        ]
    tables = {
        "track_points": points,
        "geofences": ["fence_id latitude longitude radius_km", (7, 0.0, 0.0, 1.0)],
    }

    expected_visits = [
        (track_id, 7, 0, 3, 4, at(MIDNIGHT - 1800), None) for track_id in range(3)
    ]
    expected_visits += [
        (3, 7, 0, 1, 2, at(MIDNIGHT + 9060), at(MIDNIGHT + 9000)),
        (3, 7, 3, 3, 1, None, None),
    ]
    assert_same_rows(run("geofence_visits", **tables), expected_visits)
    expected_occupancy = [
        (7, MONDAY, 3, 3 * 1800.0, 3),
        (7, TUESDAY, 1, 3 * 7200.0 + 60, 3),
        (7, None, 1, None, None),
    ]
    assert_same_rows(run("zone_occupancy", **tables), expected_occupancy)


def test_reopened_incident_with_tied_latest_reports(run):
    reports = [
        "id incident_id event_time incident_type incident_status",
        ("early", "i", -5, "Fire", "Resolved"),
        ("opens", "i", 0, "Fire", "Active"),
        ("ends", "i", 90, "Fire", "Resolved"),
        (LESSER, "i", 100, "Fire", "Active"),
        (GREATER, "i", 100, "Medical", None),
        ("no incident", "i", 200, "None", "Active"),
    ]
    expected = [("i", 5, "Medical", None, at(0), at(90), 90.0, True)]
    assert_same_rows(run("incident_lifecycle", emergency_data=reports), expected)


def test_linking_devices_requires_three_encounters(run):
    times = {
        LESSER: [0, 100, 200],
        GREATER: [20, 120, 220],
        "twice": [-20, 80, 180 - MICROSECOND],
    }
    fixes = ["id device_id event_time latitude longitude"]
    fixes += [
        (f"{device}{second}", device, second, 1.0, 1.0)
        for device in times
        for second in times[device]
    ]
    assert_same_rows(
        run("riding_groups", gps_data=fixes),
        [(MONDAY, LESSER, LESSER, 2), (MONDAY, GREATER, LESSER, 2)],
    )


def test_message_delayed_exactly_two_minutes_is_not_late(run):
    values = (
        f'{{"timestamp": "{at(seconds).isoformat()}"}}'.encode()
        for seconds in (120, 0, -MICROSECOND)
    )
    log = [
        "topic partition_no offset_no msg_value",
        *(("t", 0, offset, value) for offset, value in enumerate(values)),
    ]
    assert_same_rows(
        run("late_message_audit", topic_messages=log),
        [("t", 0, 2, at(-MICROSECOND), at(120), 120.000001)],
        0,
    )


def test_air_quality_reading_is_valid_for_ten_minutes_across_midnight(run):
    readings = [
        "device_id event_time air_quality_index",
        ("d", MIDNIGHT - 700, 1),
        ("d", MIDNIGHT - 60, 2),
    ]
    readings += [("d", MIDNIGHT - 60, 4)]
    expected = [
        ("d", MONDAY, 1, 600.0),
        ("d", MONDAY, 4, 60.0),
        ("d", TUESDAY, 4, 540.0),
    ]
    assert_same_rows(run("air_quality_exposure", weather_data=readings), expected)


def test_weather_asof_join_matches_reading_exactly_ten_minutes_old(run):
    readings = [
        "device_id event_time temperature weather_condition",
        ("d", 0, 5.0, LESSER),
        ("d", 0, 5.0, GREATER),
    ]
    fixes = [
        "id device_id event_time",
        ("early", "d", -MICROSECOND),
        ("just", "d", 600),
        ("late", "d", 600 + MICROSECOND),
    ]
    joined_df = run("gps_with_weather", gps_data=fixes, weather_data=readings).select(
        "id", "weather_condition"
    )
    assert_same_rows(joined_df, [("early", None), ("just", GREATER), ("late", None)])


def test_camera_travel_time_of_exactly_ten_minutes_is_included(run):
    events = [
        (0, "a"),
        (600, "b"),
        (1200 + MICROSECOND, "a"),
        (1300 + MICROSECOND, "b"),
    ]
    sightings = [
        "id device_id event_time camera_id",
        *((str(n), "d", *event) for n, event in enumerate(events)),
    ]
    assert_same_rows(
        run("camera_travel_times", traffic_data=sightings),
        [("a", "b", 2, 100.0, 350.0, 600.0)],
    )


def test_scorecard_week_starts_on_monday_and_tied_failure_counts_share_rank(run):
    monday = -10 * 3600
    reports = [(id_, "a", 0, "i", "Accident") for id_ in "12"]
    scorecard_df = run(
        "rider_scorecard",
        gps_data=[
            "id device_id event_time speed",
            ("1", "a", monday - MICROSECOND, 30.0),
            ("2", "c", monday, -1.0),
        ],
        failures_data=[
            "id device_id event_time num_failures",
            ("1", "a", 0, 4),
            ("2", "b", 0, 4),
            ("3", "b", 0, 0),
        ],
        emergency_data=["id device_id event_time incident_id incident_type", *reports],
    )
    expected = [
        ("a", date(2024, 4, 29), 1, 1, 30.0, 0, 0, 0, 0, 1),
        ("a", MONDAY, 0, 0, None, 1, 1, 4, 1, 1),
        ("b", MONDAY, 0, 0, None, 2, 1, 4, 0, 1),
        ("c", MONDAY, 1, 1, None, 0, 0, 0, 0, 3),
    ]
    assert_same_rows(scorecard_df, expected)
