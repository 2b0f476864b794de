"""Test operators against brute-force references, with and without slicing of skewed keys."""

import random
import statistics
from datetime import timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, last, lead, lit, struct, when

from roadbook.functions.geodesy import place
from roadbook.operators import scans
from roadbook.operators.asof import asof_join, with_trailing_window_summary
from roadbook.operators.components import connected_components
from roadbook.operators.dedupe import deduplicate_within_batches
from roadbook.operators.least_squares import fit_least_squares
from roadbook.operators.lookup import lookup_join
from roadbook.operators.proximity import CircleIndex, Proximity
from roadbook.operators.ranking import min_median_max
from roadbook.operators.series import Series
from roadbook.operators.sessions import merge_spans
from roadbook.operators.shortest_paths import compute_shortest_path_costs
from roadbook.operators.sizing import BROADCAST_SETTING
from roadbook.operators.throttle import throttle
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    at,
    collect_dicts,
    group_rows,
    make_table,
    collect_tuples,
)

MINUTE = timedelta(minutes=1)
POINTS_SCHEMA = "key string, n bigint, point_time timestamp"


def sample_skewed_key(rng):
    return rng.choice(["hot"] * 6 + ["a", "b", "c"])


def test_scans_match_native_window_functions(spark, both_ways):
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None] * 3 + ["a", "b"]
    data = [
        {"key": rng.choice(keys), "n": n, "v": rng.choice([None] * 9 + [n % 17])}
        for n in range(200)
    ]
    df = make_table(
        spark, "key string, n int, v int", [*data, {"key": "single", "n": 0, "v": 1}]
    )
    scanned = Series.of(df, ["key"], ["n"]).scan(
        a=scans.previous("v"),
        b=scans.held("v"),
        c=scans.next_row("v"),
        d=scans.max_before("v"),
        e=scans.running_max("v"),
        f=scans.running_count(col("v") > 3),
        g=scans.aggregate_over_key(F.sum, "v"),
    )
    window = Window.partitionBy("key").orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "*",
        last("v", True).over(preceding_window),
        last("v", True).over(window),
        lead(struct("v")).over(window),
        F.max("v").over(preceding_window),
        F.max("v").over(window),
        count_if(col("v") > 3).over(window),
        F.sum("v").over(Window.partitionBy("key")),
    )
    assert_same_rows(scanned.rows, expected)


@pytest.mark.parametrize(
    ("scan", "offset"), [(scans.previous_row, -1), (scans.next_row, 1)]
)
@pytest.mark.parametrize("kept", ["true", "n % 50 < 3"])
def test_lag_and_lead_cross_slice_boundaries_and_empty_slices(
    spark, both_ways, scan, offset, kept
):
    rng = random.Random(8)
    data = [
        {"key": rng.choice(["hot"] * 5 + [None] * 3 + ["a"]), "n": n}
        for n in [None, *range(200)]
    ]
    df = make_table(spark, "key string, n int", data)
    series = Series.of(df, ["key"], ["n"])
    scanned = (series if kept == "true" else series.where(expr(kept))).scan(
        neighbour=scan("n")
    )
    expected = lead(struct("n"), offset).over(Window.partitionBy("key").orderBy("n"))
    assert_same_rows(scanned.rows, df.where(kept).select("*", expected))


@pytest.mark.parametrize("heap", [0, 400])
@pytest.mark.parametrize("scan", ["next_row", "previous_row", "running_sum", "held"])
def test_duplicates_count_once_and_are_reduced_before_windowing(
    spark, small_key_rows, scan, heap
):
    small_key_rows(8)
    data = [{"key": "hot", "n": n} for n in range(150) for _ in range(1 + n % 3)] + [
        {"key": "hot", "n": 70}
    ] * heap
    df = make_table(spark, "key string, n int", data)
    scan_spec = getattr(scans, scan)("n")
    series = Series.of(df, ["key"], ["n"], has_copies=True)
    assert series.is_sliced
    assert series.frame.where("n = 70").count() <= 2
    expected = df.distinct().select(
        "*", scan_spec.within(Window.partitionBy("key").orderBy("n"))
    )
    assert_same_rows(series.scan(seen=scan_spec).rows, expected)


@pytest.mark.parametrize("least", [0, 7])
def test_runs_are_numbered_and_aggregated_across_slices(spark, both_ways, least):
    rng = random.Random(9)
    data = [
        {
            "key": sample_skewed_key(rng),
            "n": n,
            "v": rng.randrange(10) if n % 100 < 50 else 1,
        }
        for n in range(300)
    ]
    expected = []
    for key, rows in group_rows(data, "key", "n").items():
        run_numbers = accumulate((row["v"] == 0 for row in rows), initial=1)
        included_rows = [
            {**row, "run_no": run_no}
            for row, run_no in zip(rows, run_numbers)
            if row["v"] >= least
        ]
        for run_no, run in group_rows(included_rows, "run_no", "n").items():
            expected.append((key, run_no, run[0]["n"], sum(row["v"] for row in run)))

    series = Series.of(
        make_table(spark, "key string, n int, v int", data), ["key"], ["n"]
    )
    row_filter = col("v") >= least if least else None
    assert_same_rows(
        series.runs(col("v") == 0, row_filter, first=(F.min, "n"), total=(F.sum, "v")),
        expected,
    )


def test_slicing_sample_size_is_bounded(spark, small_key_rows, monkeypatch):
    small_key_rows(100)
    monkeypatch.setattr("roadbook.operators.slicing._MAX_SAMPLES", 400)
    df = spark.range(20_000).withColumn("key", lit(0))
    series = Series.of(df, ["key"], ["id"])
    assert 20 < series.slices.count() <= 100
    assert (
        series.scan(place=scans.running_count()).rows.where("place = id + 1").count()
        == 20_000
    )


def test_slices_only_skewed_keys_even_with_tied_timestamps(spark):
    df = spark.range(3_000_000).withColumns(
        {"key": F.least(col("id") % 3000, lit(2000)), "t": lit(0)}
    )
    assert not Series.of(df.where("key < 2000"), ["key"], ["t", "id"]).is_sliced

    sliced = Series.of(df, ["key"], ["t", "id"])
    partition_counts = sliced.frame.groupBy(*sliced.part).count()
    assert partition_counts.where("key < 2000").count() == 2000
    assert partition_counts.agg(F.max("count")).first()[0] < 3_000_000 / 8


@pytest.mark.parametrize("order", [["point_time", "n"], ["n"]])
@pytest.mark.parametrize("step_s", [0.4, 20])
def test_throttle_matches_sequential_reference(spark, both_ways, order, step_s):
    rng = random.Random(2)
    data = [
        {
            "key": sample_skewed_key(rng),
            "n": n,
            "point_time": at(int(n * step_s) - rng.choice([0, 0, 0, 20, 100])),
        }
        for n in range(500)
    ]
    for row in data[200:260]:
        row["point_time"] = at(-86400)
    expected = [
        (*row.values(), row_number)
        for rows in group_rows(data, "key", *order).values()
        for row_number, row in enumerate(brute_force.throttle_points(rows, MINUTE), 1)
    ]
    assert_same_rows(
        throttle(
            make_table(spark, POINTS_SCHEMA, data),
            ["key"],
            order,
            "point_time",
            MINUTE,
            "no",
        ),
        expected,
    )


def test_throttle_gap_is_inclusive_and_measured_from_last_accepted_row(spark):
    data = [
        {"key": "a", "n": n, "point_time": at(s)}
        for n, s in enumerate([0, 59.999999, 60, 60, 110, 130, 185])
    ]
    accepted = throttle(
        make_table(spark, POINTS_SCHEMA, data),
        ["key"],
        ["n"],
        "point_time",
        MINUTE,
        "no",
    )
    assert_same_rows(accepted.select("n", "no"), [(0, 1), (2, 2), (5, 3)])


def test_throttle_rejects_zero_gap(spark):
    with pytest.raises(ValueError, match="positive"):
        throttle(
            make_table(spark, POINTS_SCHEMA, []),
            ["key"],
            ["n"],
            "point_time",
            timedelta(0),
            "no",
        )


def test_asof_join_forward_fills_columns_independently(spark, both_ways):
    rows = [
        {"key": key, "t": t, "id": 0}
        for key in ("a", "b", None)
        for t in [None, *range(12)]
    ]
    readings = [
        {"key": "a", "t": 2, "x": 1, "y": 1},
        {"key": "a", "t": 9, "x": 2},
        {"key": "c", "t": 0, "x": 3},
    ]
    joined = asof_join(
        make_table(spark, "key string, t int, id int", rows),
        make_table(spark, "key string, t int, x int, y int", readings),
        ["key"],
        "t",
        ["id"],
    )
    assert joined.count() == len(rows)
    assert_same_rows(
        joined.where("x > 0").drop("id"),
        [("a", t, 1 if t < 9 else 2, 1) for t in range(2, 12)],
    )


def test_trailing_window_bounds_are_inclusive(spark, both_ways):
    rng = random.Random(3)
    rows, readings = (
        [
            {"key": sample_skewed_key(rng), "t": at(10 * rng.randrange(60)), "id": n}
            for n in range(80)
        ]
        for _ in "ab"
    )
    readings = [{**reading, "v": rng.random()} for reading in readings]
    expected = []
    for row in rows:
        values = [
            r["v"]
            for r in readings
            if r["key"] == row["key"] and row["t"] - MINUTE <= r["t"] <= row["t"]
        ]
        expected.append((*row.values(), len(values), max(values, default=None)))
    schema = "key string, t timestamp, id int"
    left = make_table(spark, schema, rows)
    right = make_table(spark, f"{schema}, v double", readings)
    assert_same_rows(
        with_trailing_window_summary(left, right, ["key"], "t", "id", MINUTE), expected
    )


def test_batch_deduplication_keeps_all_keys_and_reduces_duplicates(spark):
    df = spark.range(3000).select(
        when(col("id") % 10 == 0, col("id")).alias("key"), "id"
    )
    keys = [
        row["key"] for row in collect_dicts(deduplicate_within_batches(df, ["key"]))
    ]
    assert set(keys) == {None, *range(0, 3000, 10)}
    assert keys.count(None) < 100


def test_median_is_exact(spark, both_ways):
    rng = random.Random(4)
    groups = {
        "one": [5],
        "two": [1, 4],
        "ties": [2, 2, 2, 9],
        "many": [rng.randrange(60) for _ in range(100)],
    }
    df = make_table(
        spark,
        "key string, v int",
        [{"key": key, "v": v} for key in groups for v in groups[key]],
    )
    expected = [
        (key, len(vs), min(vs), float(statistics.median(vs)), max(vs))
        for key, vs in groups.items()
    ]
    assert_same_rows(min_median_max(df, ["key"], "v"), expected)


def test_merge_spans_handles_nested_spans_and_inclusive_gap(spark):
    spans = [(0, 1000), (300, 310), (1060, 1060), (1120.000001, 1130)]
    rows = [
        {"key": "a", "start_time": at(start), "end_time": at(end), "n": 1}
        for start, end in spans
    ]
    df = make_table(
        spark, "key string, start_time timestamp, end_time timestamp, n bigint", rows
    )
    merged = merge_spans(df, "key", MINUTE, F.sum("n").alias("n"))
    assert_same_rows(
        merged, [("a", at(0), at(1060), 3), ("a", at(1120.000001), at(1130), 1)]
    )


def test_connected_components_on_shuffled_chain_star_and_cycles(spark, both_ways):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(1001, 1060)),
        (2000, 2000),
        (2001, 2002),
        (2002, 2001),
    ]
    actual = group_rows(
        collect_dicts(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        ),
        "component",
    )
    assert {
        frozenset(row["node"] for row in rows) for rows in actual.values()
    } == brute_force.components(edges)
    assert sum(map(len, actual.values())) == 363


@pytest.mark.parametrize("tile_cells", [4, 256])
def test_shortest_path_costs_match_iterative_relaxation(spark, tile_cells):
    rng = random.Random(6)
    edges = {
        ((lat, lon), (lat + north, lon + east)): float(rng.choice([0, 1, 2, 50]))
        for lat in range(-4, 4)
        for lon in range(-4, 4)
        for north, east in rng.sample([(0, 1), (1, 0), (0, -1), (-1, 0), (1, 1)], 3)
    }
    sources = {(-3, -3), (2, 1), (900, 900)}
    actual = compute_shortest_path_costs(
        spark.createDataFrame(sorted(sources) * 2, "cell_lat int, cell_lon int"),
        spark.createDataFrame(
            [(*start, *end, cost) for (start, end), cost in edges.items()],
            "cell_lat int, cell_lon int, to_lat int, to_lon int, cost double",
        ),
        tile_cells,
    )
    assert_same_rows(
        actual,
        [
            (*cell, cost)
            for cell, cost in brute_force.shortest_path_costs(sources, edges).items()
        ],
    )


CENTRES = [(36.7, -4.4), (0.0, 180.0), (90.0, 0.0)]


def make_ring_points(centre, radius_m):
    coordinates = (
        brute_force.integrate_geodesic(*centre, azimuth, radius_m)
        for azimuth in range(0, 360, 40)
    )
    return [
        {"latitude": latitude, "longitude": longitude}
        for latitude, longitude in coordinates
    ]


def make_table_with_place(spark, schema, rows):
    return make_table(
        spark, f"{schema}, latitude double, longitude double", rows
    ).withColumn("place", place())


def test_proximity_finds_pairs_at_pole_and_across_antimeridian(spark, both_ways):
    schema = "party string, event_time timestamp"
    rows = [
        {"party": "own", "event_time": at(0), "latitude": lat, "longitude": lon}
        for lat, lon in CENTRES
    ]
    candidates = [
        {"party": party, "event_time": at(seconds), **position}
        for centre in CENTRES
        for party, metres, seconds in [
            ("near", 99.99, -60),
            ("far", 100.01, 0),
            ("late", 5, 60.001),
            ("own", 5, 0),
        ]
        for position in make_ring_points(centre, metres)
    ]
    proximity = Proximity(100.0, MINUTE)
    candidates = make_table_with_place(spark, schema, candidates)
    pairs = proximity.pairs(
        make_table_with_place(spark, schema, rows),
        candidates,
        "party",
        proximity.crowds(candidates, "party"),
    )
    assert_same_rows(pairs.select("other.party", "distance_m"), [("near", 99.99)] * 27)


def test_circle_index_matches_only_interior_points_for_any_radius(spark, both_ways):
    circles = [
        (*centre, radius) for centre, radius in zip(CENTRES, [30.0, 4000.0, 900_000.0])
    ]
    points = [
        {"inside": margin < 0, **position}
        for *centre, radius in circles
        for margin in (-0.01, 0.01)
        for position in make_ring_points(centre, radius + margin)
    ]
    points = make_table_with_place(spark, "inside boolean", points)
    circles = [
        dict(zip(("latitude", "longitude", "radius_m"), circle)) for circle in circles
    ]
    index = CircleIndex(make_table_with_place(spark, "radius_m double", circles))
    assert (
        collect_tuples(index.match(points, points.columns, points).select("inside"))
        == [(True,)] * 27
    )


def test_least_squares_matches_numpy_and_detects_collinearity(spark):
    data = np.random.default_rng(7).normal([1000, 0, 5], [1, 0.001, 3], (50, 3))
    df = spark.createDataFrame(data.tolist(), "x double, y double, target double")
    fit = fit_least_squares(df, ["x", "y"], "target")
    expected = np.linalg.lstsq(np.column_stack([np.ones(50), data[:, :2]]), data[:, 2])[
        0
    ]
    assert [fit.intercept, *fit.slopes.values()] == pytest.approx(expected)
    assert fit.is_unique
    assert not fit_least_squares(
        df.withColumn("y", 3 * col("x") + 1), ["x", "y"], "target"
    ).is_unique
    assert not fit_least_squares(
        df.withColumn("y", lit(0.1)), ["x", "y"], "target"
    ).is_unique
    assert (
        fit_least_squares(
            df.withColumn("target", lit(0.1)), ["x", "y"], "target"
        ).r_squared
        is None
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_is_salted_above_broadcast_threshold_and_matches_native_join(
    spark, how
):
    df = spark.range(300).selectExpr("if(id % 3 = 0, 7, nullif(id, 1)) AS key", "id")
    lookup_df = spark.range(5, 50).selectExpr(
        "id AS key", "repeat('x', int(id)) AS fact"
    )
    spark.conf.set(BROADCAST_SETTING, "2000")
    try:
        joined = lookup_join(df, lookup_df, ["key"], how, spread_by=["id"])
    finally:
        spark.conf.unset(BROADCAST_SETTING)
    assert "_salt" in joined._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(joined, df.join(lookup_df, "key", how))
