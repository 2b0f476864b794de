"""Test dense GPS clusters and shared device IDs on synthetic data against brute-force and known results."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from roadbook.operators import box_tree
from roadbook.operators.series import Series
from roadbook.plans.fleet.groups import find_riding_groups
from roadbook.plans.fleet.untangle import shared_id_untangle, assign_ride_ids
from tests.helpers import assert_same_rows, at, load_rows, make_table, collect_tuples


def crowd(seed, n_rows, spread_m):
    """Generate a ten-minute cluster of points for 50 entities, rounded to whole metres to produce distance ties."""
    rng = np.random.default_rng(seed)
    positions = rng.normal(0, spread_m, (n_rows, 2)).round()
    return np.column_stack(
        [
            positions,
            np.zeros(n_rows),
            rng.integers(0, 600, n_rows),
            np.arange(n_rows) % 50,
        ]
    )


@pytest.mark.parametrize("spread_m", [0, 3, 400])
def test_box_tree_matches_brute_force_neighbour_search(spread_m):
    points = crowd(1, 777, spread_m)
    queries = crowd(2, 200, spread_m)
    for query, distances in zip(
        queries,
        box_tree.BoundingBoxTree(points).distances(queries, reach=500, interval=20),
    ):
        candidates = (
            point
            for point in points
            if abs(point[3] - query[3]) <= 20 and point[4] != query[4]
        )
        neighbours = [
            (metres, point[4])
            for point in candidates
            if (metres := math.dist(point[:3], query[:3])) <= 500
        ]
        assert set(np.flatnonzero(distances < math.inf)) == {
            entity_id for _, entity_id in neighbours
        }
        assert (distances.min(), distances.argmin()) == pytest.approx(
            min(neighbours, default=(math.inf, 0))
        )


def test_box_tree_scales_near_linearly_on_dense_clusters(monkeypatch):
    evaluation_counts = Counter()
    original_distance = box_tree._distance

    def distance_spy(queries, *args):
        evaluation_counts[n_rows] += len(queries)
        return original_distance(queries, *args)

    monkeypatch.setattr(box_tree, "_distance", distance_spy)
    for n_rows in (2000, 4000):
        box_tree.BoundingBoxTree(crowd(1, n_rows, 20)).distances(
            crowd(2, n_rows, 20), reach=500, interval=120
        )
    assert evaluation_counts[4000] < 2.7 * evaluation_counts[2000]


def test_single_fix_in_dense_cluster_links_only_to_device_with_three_fixes(
    spark, both_ways
):
    times = {
        f"single {n}": [0, *range(2000 + 900 * n, 2900 + 900 * n, 300)]
        for n in range(30)
    }
    times |= {"double": [0, 1], "host": [1000, 1010, 1030], "guest": [1015]}
    rows = [
        {
            "id": f"{device}/{second}",
            "device_id": device,
            "event_time": at(second),
            "latitude": 1.0,
            "longitude": 1.0,
        }
        for device, seconds in times.items()
        for second in seconds
    ]
    groups_df = find_riding_groups(make_table(spark, "gps_data", rows)).drop(
        "ride_date"
    )
    assert_same_rows(groups_df, [("guest", "guest", 2), ("host", "guest", 2)])


def test_series_deduplication_preserves_negative_zero(spark, both_ways):
    df = make_table(
        spark,
        "key int, id int, value double",
        [{"key": 1, "id": 1, "value": -0.0}] * 500,
    )
    ((value,),) = collect_tuples(
        Series.of(df, ["key"], ["id"], has_copies=True).rows.select("value")
    )
    assert math.copysign(1, value) == -1


def test_units_sharing_a_device_id_get_separate_ride_ids(spark, both_ways):
    def make_fix(id_, device, second, latitude, longitude):
        return {
            "id": id_,
            "device_id": device,
            "event_time": at(second),
            "latitude": latitude,
            "longitude": longitude,
        }

    rng, rows, expected = random.Random(1), [], []
    for unit, latitude in enumerate([10.0, 10.03, 10.06, 40.0]):
        ticks = [tick for tick in range(20) if tick == 0 or rng.random() > 0.15]
        rows += [
            make_fix(
                f"{unit}/{tick}",
                "shared",
                45 * tick + 9 * unit,
                latitude,
                5 + tick * 0.004,
            )
            for tick in ticks
        ]
        expected += [(f"{unit}/{tick}", True, f"{unit}/0") for tick in ticks]
    rows += [
        make_fix("spike", "shared", 100, 11.0, 5.0),
        make_fix("lost", "shared", 101, None, None),
        rows[0],
        {},
    ]
    rows += [
        make_fix(id_, "own", second, 1.0, 1.0)
        for id_, second in [("a", 0), ("b", 600), ("c", 1201)]
    ]
    expected += [("spike", True, "spike"), ("lost", True, None)]
    expected += [("a", False, "a"), ("b", False, "a"), ("c", False, "c")]
    assert_same_rows(
        assign_ride_ids(make_table(spark, "gps_data", rows)).select(
            "id", "is_shared", "ride_id"
        ),
        expected,
    )


def make_gps_fix(id_, second, north_m, east_m, speed=None, direction=None):
    position = {
        "latitude": 0.0004 + north_m / 111_320,
        "longitude": 5.0004 + east_m / 111_320,
    }
    motion = {"speed": speed, "direction": direction}
    return {
        "id": id_,
        "device_id": "shared",
        "event_time": at(second),
        **position,
        **motion,
    }


def assert_rides(spark, rides):
    """Assert that fixes are assigned to the given rides, adding a distant unit so the ID is detected as shared."""
    rides = [
        *rides,
        [make_gps_fix(f"far/{tick}", 10 * tick - 5, 500_000, 0) for tick in range(30)],
    ]
    result_df = assign_ride_ids(
        make_table(spark, "gps_data", [fix for ride in rides for fix in ride])
    )
    assert_same_rows(
        result_df.select("id", "ride_id"),
        [(fix["id"], ride[0]["id"]) for ride in rides for fix in ride],
    )


def test_finds_successor_among_interleaved_fixes_from_other_units(spark, both_ways):
    seconds = 0, 30, 90, 240, 840
    parked_rides = [
        [make_gps_fix(f"{unit}/{second}", second, 2 * unit, 0) for second in seconds]
        for unit in range(15)
    ]
    assert_rides(spark, parked_rides)


def test_crossing_units_are_separated_by_speed_and_heading(spark):
    eastbound = [
        make_gps_fix(f"east/{tick}", 40 * tick, 0, 400 * tick, 36.0, "East")
        for tick in range(6)
    ]
    westbound = [
        make_gps_fix(f"west/{tick}", 40 * tick + 5, 8, 1950 - 400 * tick, 36.0, "West")
        for tick in range(6)
    ]
    assert_rides(spark, [eastbound, westbound])


def test_ride_assignment_preserves_all_fix_ids(spark, awkward_dir):
    ids = {row["id"] for row in load_rows(awkward_dir, "gps_data")} - {None}
    assert_same_rows(
        shared_id_untangle(spark, awkward_dir).select("id").dropna(),
        [(id_,) for id_ in ids],
    )
