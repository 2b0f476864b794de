"""Tests for track jobs with no SQL equivalent, using brute-force references or synthetic rides with known results."""

import cmath
import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import groupby, pairwise

from roadbook.plans.maps.streets import (
    build_street_network,
    match_to_streets,
    street_map_inference,
)
from roadbook.plans.maps.travel_times import travel_time_from_fences
from roadbook.plans.tracks.manoeuvres import detect_manoeuvres
from roadbook.plans.tracks.routes import match_routes, similar_routes
from roadbook.plans.tracks.shape import smooth, track_simplify, track_smooth
from roadbook.plans.tracks.unusual import score_ride_anomalies
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    at,
    collect_dicts,
    group_rows,
    has_valid_coordinates,
    load_rows,
    make_table,
    collect_tuples,
)

METRES_PER_DEGREE = 111_000


def load_valid_points(data_dir, timed=False):
    return [
        p
        for p in load_rows(data_dir, "track_points")
        if has_valid_coordinates(p) and (p["point_time"] or not timed)
    ]


def cell(row):
    return math.floor(row["latitude"] * 500), math.floor(row["longitude"] * 500)


def expected_smoothed_points(points):
    expected = []
    for track in group_rows(points, "track_id", "point_time", "point_no").values():
        deduplicated = [
            next(group)
            for _, group in groupby(track, key=lambda point: point["point_time"])
        ]
        expected += [
            (p["track_id"], p["point_no"], *position)
            for p, position in zip(
                deduplicated, brute_force.kalman_filter(deduplicated)
            )
        ]
    return expected


def make_track_points(track_id, positions, noise_m=0.5):
    """Build track points one second apart from complex positions, in metres east and north of an origin on the equator."""
    rng = random.Random(track_id)
    return [
        {
            "track_id": track_id,
            "point_no": point_no,
            "device_id": f"unit-{track_id}",
            "point_time": at(point_no),
            "latitude": (position.imag + rng.gauss(0, noise_m)) / METRES_PER_DEGREE,
            "longitude": 30
            + (position.real + rng.gauss(0, noise_m)) / METRES_PER_DEGREE,
            "elevation": 100.0,
            "speed": 3.6 * abs(position - positions[point_no - 1 if point_no else 1]),
        }
        for point_no, position in enumerate(positions)
    ]


def test_track_simplify_matches_douglas_peucker(spark, data_dir):
    expected = [
        (point["track_id"], point["point_no"], point["latitude"], point["longitude"])
        for track in group_rows(
            load_valid_points(data_dir), "track_id", "point_no"
        ).values()
        for point in brute_force.douglas_peucker(track, 10)
    ]
    assert_same_rows(track_simplify(spark, data_dir), expected)


def test_track_smooth_matches_kalman_filter(spark, data_dir):
    assert_same_rows(
        track_smooth(spark, data_dir),
        expected_smoothed_points(load_valid_points(data_dir, timed=True)),
        tolerance=1e-11,
    )


def test_smoothing_propagates_state_across_slices_too_short_to_converge(
    spark, small_key_rows
):
    small_key_rows(20)
    points = [
        {**point, "point_time": at(n / 1000)}
        for n, point in enumerate(make_track_points(1, list(range(0, 300, 10))))
    ]
    assert_same_rows(
        smooth(make_table(spark, "track_points", points)),
        expected_smoothed_points(points),
        tolerance=1e-12,
    )


def test_travel_times_match_shortest_path_costs(spark, data_dir):
    durations_by_edge = defaultdict(list)
    for track in group_rows(
        load_valid_points(data_dir, timed=True), "track_id", "point_no"
    ).values():
        cell_entries = [
            (grid_cell, next(points)["point_time"])
            for grid_cell, points in groupby(track, key=cell)
        ]
        for (from_cell, start_time), (to_cell, end_time) in pairwise(cell_entries):
            if math.dist(from_cell, to_cell) < 2 and end_time > start_time:
                durations_by_edge[from_cell, to_cell].append(
                    (end_time - start_time).total_seconds()
                )
    sources = {
        cell(fence)
        for fence in load_rows(data_dir, "geofences")
        if has_valid_coordinates(fence)
    }
    costs = brute_force.shortest_path_costs(
        sources,
        {
            edge: statistics.median(durations)
            for edge, durations in durations_by_edge.items()
        },
    )
    assert_same_rows(
        travel_time_from_fences(spark, data_dir),
        [(*grid_cell, cost) for grid_cell, cost in costs.items()],
    )


def test_similar_routes_have_exact_scores_and_high_recall(spark, large_dir):
    routes = {
        track_id: set(map(cell, points))
        for track_id, points in group_rows(
            load_valid_points(large_dir), "track_id"
        ).items()
    }
    routes = {track_id: cells for track_id, cells in routes.items() if len(cells) >= 5}

    def jaccard_similarity(a, b):
        return len(routes[a] & routes[b]) / len(routes[a] | routes[b])

    best_scores = {
        a: max(jaccard_similarity(a, b) for b in routes if b != a) for a in routes
    }
    matches = collect_tuples(similar_routes(spark, large_dir))
    assert all(
        a != b and 0.7 <= score == jaccard_similarity(a, b) for a, b, score in matches
    )
    near_optimal_tracks = {
        track_id
        for track_id, _, score in matches
        if score >= best_scores[track_id] - 0.1
    }
    assert (
        len(near_optimal_tracks)
        >= 0.97 * sum(score >= 0.7 for score in best_scores.values())
        > 50
    )


def test_every_duplicate_of_a_popular_route_is_matched(spark, both_ways):
    points = [
        point
        for track_id in range(60)
        for point in make_track_points(track_id, [100j + 250 * n for n in range(8)], 0)
    ]
    matches = match_routes(make_table(spark, "track_points", points))
    assert_same_rows(
        matches.drop("match_track_id"), [(track_id, 1.0) for track_id in range(60)]
    )


def test_detects_manoeuvres_in_scripted_lesson(spark):
    straight = [(8, 0)] * 15
    slalom = [
        (8, 35),
        *[(8, angle) for _ in range(3) for angle in (-35, -35, 0, 35, 35, 0)],
        (8, -35),
    ]
    gentle_stop = [(v, 0) for v in range(7, 0, -1)]
    emergency_stop = [(4, 0), (0, 0)]
    wait_and_accelerate = [(0, 0)] * 30 + gentle_stop[::-1]
    exercises = [
        [(6, 30)] * 3,
        [(6, -30)] * 3,
        gentle_stop + wait_and_accelerate,
        [(4, 36)] * 5,
        slalom,
        emergency_stop + wait_and_accelerate,
        [(6, -24)] * 15,
    ]
    positions, heading = [0j], 0.0
    for distance_m, left_turn_deg in [
        *straight,
        *(step for exercise in exercises for step in exercise + straight),
    ]:
        heading += math.radians(left_turn_deg)
        positions.append(positions[-1] + cmath.rect(distance_m, heading))
    points = make_track_points(1, positions)
    points[7]["latitude"] += 0.02
    for point in points[17:]:
        point["point_time"] -= timedelta(minutes=8)

    manoeuvres = detect_manoeuvres(make_table(spark, "track_points", points)).orderBy(
        "first_point_no"
    )
    names = [row["manoeuvre"] for row in collect_dicts(manoeuvres)]
    assert names == [
        "left_turn",
        "right_turn",
        "u_turn",
        "slalom",
        "emergency_stop",
        "loop",
    ]
    assert all(0 < row["duration_s"] < 30 for row in collect_dicts(manoeuvres))


def test_anomalous_rides_are_flagged_with_correct_reason(spark):
    baseline = [100j + 10 * n for n in range(200)]
    rides = {track_id: make_track_points(track_id, baseline) for track_id in range(60)}
    rides[0] = make_track_points(0, [position + 5000j for position in baseline])
    rides[1] = make_track_points(1, baseline[::2])
    rides[2] = [
        {**point, "speed": 36.0 + 12 * (-1) ** point["point_no"]} for point in rides[2]
    ]
    rides[3] = [
        {**point, "elevation": None if point["point_no"] % 3 else 1.0}
        for point in rides[3]
    ]
    scores = score_ride_anomalies(
        make_table(
            spark, "track_points", [point for ride in rides.values() for point in ride]
        )
    )
    expected_reasons = ["lone_route", "odd_speed", "harsh_riding", "sensor_faults"]
    assert_same_rows(
        scores.where("is_unusual").select("track_id", "main_sign"),
        enumerate(expected_reasons),
    )


def test_infers_streets_of_synthetic_grid(spark):
    rng = random.Random(1)
    junctions = {
        (x, y): 300 * complex(x, y) * cmath.rect(1, 0.3)
        for x in range(4)
        for y in range(4)
    }
    walks, points = {}, []
    for track_id in range(40):
        walk = [rng.choice(list(junctions))]
        while len(walk) < 9:
            walk.append(
                rng.choice(
                    [
                        node
                        for node in junctions
                        if math.dist(node, walk[-1]) == 1 and node not in walk[-2:]
                    ]
                )
            )
        positions = [
            junctions[a] + (junctions[b] - junctions[a]) * n / 23
            for a, b in pairwise(walk)
            for n in range(23)
        ]
        walks[track_id] = walk
        points += make_track_points(
            track_id, [*positions, junctions[walk[-1]]], noise_m=1.5
        )

    def find_junction(row, endpoint):
        position = (
            complex(row[f"{endpoint}_longitude"] - 30, row[f"{endpoint}_latitude"])
            * METRES_PER_DEGREE
        )
        (nearest,) = [
            node for node in junctions if abs(junctions[node] - position) < 10
        ]
        return nearest

    passages = match_to_streets(make_table(spark, "track_points", points))
    passages_by_track = group_rows(collect_dicts(passages), "track_id", "passage_no")
    for track_id, walk in walks.items():
        assert [
            (find_junction(row, "from"), find_junction(row, "to"))
            for row in passages_by_track[track_id]
        ] == list(pairwise(walk))
    streets = collect_dicts(build_street_network(passages))
    assert len({street["street_id"] for street in streets}) == 24
    assert all(290 < street["length_m"] < 320 for street in streets)


def assert_passages_cover_tracks(passages, points):
    passages_by_track = group_rows(passages, "track_id", "passage_no")
    points_by_track = group_rows(points, "track_id", "point_no")
    assert passages_by_track.keys() == points_by_track.keys()
    for track_id, rows in passages_by_track.items():
        starts, ends = (
            [row[column] for row in rows]
            for column in ("first_point_no", "last_point_no")
        )
        assert [*starts, points_by_track[track_id][-1]["point_no"]] == [
            points_by_track[track_id][0]["point_no"],
            *ends,
        ]
        assert [row["passage_no"] for row in rows] == list(range(1, len(rows) + 1))


def test_map_matching_fully_covers_every_sample_track(spark, data_dir):
    passages = collect_dicts(street_map_inference(spark, data_dir))
    assert_passages_cover_tracks(passages, load_rows(data_dir, "track_points"))


def test_assigns_streets_without_junctions_but_not_to_gaps_or_stationary_tracks(spark):
    straight = [10 * n for n in range(60)]
    points = [
        *make_track_points(1, straight, 0),
        *({**point, "point_time": None} for point in make_track_points(2, straight, 0)),
        *(
            point
            for point in make_track_points(3, straight, 0)
            if not 20 < point["point_no"] < 40
        ),
        *make_track_points(4, [0, 0, 0], 0),
    ]
    passages = collect_dicts(
        match_to_streets(make_table(spark, "track_points", points))
    )
    assert_passages_cover_tracks(passages, points)
    passages_by_track = group_rows(passages, "track_id", "passage_no")
    street_ids = {
        track_id: [row["street_id"] for row in rows]
        for track_id, rows in passages_by_track.items()
    }
    assert street_ids[1] == street_ids[2] != [None] == street_ids[4]
    assert [street_id is None for street_id in street_ids[3]] == [False, True, False]
