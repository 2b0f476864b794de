"""Test column expressions for distances, timestamps and JSON."""

import json
import random
import uuid
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from roadbook.functions.geodesy import SHORT_RANGE_M, REGIONAL_RANGE_M, distance_m
from roadbook.functions.json_text import flatten_location, json_string, with_json_object
from roadbook.functions.places import TEST_ZONE, Zone
from roadbook.functions.times import iso_text, parse_iso, time_parts, week_start
from roadbook.functions.values import parse_number, deterministic_uuid
from tests.brute_force import integrate_geodesic
from tests.helpers import make_table, collect_tuples


def distances(spark, pairs, **options):
    df = spark.createDataFrame(
        [tuple(map(float, pair)) for pair in pairs],
        "a double, b double, c double, d double",
    )
    return [
        metres
        for (metres,) in collect_tuples(
            df.select(distance_m(("a", "b"), ("c", "d"), **options))
        )
    ]


def evaluate_expressions(spark, data_type, values, *expressions):
    return collect_tuples(
        make_table(
            spark, f"value {data_type}", [{"value": value} for value in values]
        ).select(*expressions)
    )


@pytest.mark.parametrize(
    ("longest_m", "error_m"),
    [(SHORT_RANGE_M, 3e-6), (REGIONAL_RANGE_M, 2e-4), (1e6, 1e-3), (1.99e7, 2e-2)],
)
def test_distance_matches_numerically_integrated_geodesic(spark, longest_m, error_m):
    rng = random.Random(1)
    random_points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    starts = [(90, 0), (0, 180), (-89.99, 5), *random_points]
    lengths = [rng.uniform(0, longest_m) for _ in starts]
    pairs = [
        (*start, *integrate_geodesic(*start, rng.uniform(0, 360), m))
        for start, m in zip(starts, lengths)
    ]
    assert distances(spark, pairs, exact_up_to_m=longest_m) == pytest.approx(
        lengths, rel=0, abs=error_m
    )


def test_distance_between_antipodal_and_identical_points(spark):
    half_meridian = 20003931.4586
    expected = {
        (0, 0, 0, 180): half_meridian,
        (90, 0, -90, 0): half_meridian,
        (30, 10, -30, -170): half_meridian,
        (0, 0, 0.5, 179.5): 19936288.579,
        (-30, 0, 29.9, 179.8): 19989832.8276,
        (0, 0, 0, 179): 19926188.852,
        (12, 180, 12, -180): 0,
    }
    assert distances(spark, expected) == pytest.approx(
        list(expected.values()), rel=0, abs=0.01
    )


@pytest.mark.parametrize(
    "zone", [TEST_ZONE, Zone(-16.5, 179.999, 3), Zone(89.99, 0, 4), Zone(70, 20, 900)]
)
def test_zone_boundary_matches_radius_at_every_azimuth(spark, zone):
    rows = [
        (
            *integrate_geodesic(
                zone.latitude, zone.longitude, azimuth, zone.radius_km * 1000 + margin
            ),
            margin < 0,
        )
        for azimuth in range(0, 360, 15)
        for margin in (-0.002, 0.002)
    ]
    rows += [
        (91.0, zone.longitude, False),
        (zone.latitude, zone.longitude + 360.0, False),
    ]
    points_df = make_table(
        spark,
        "latitude double, longitude double, inside boolean",
        [dict(zip(("latitude", "longitude", "inside"), row)) for row in rows],
    )
    assert points_df.where(zone.contains() != col("inside")).collect() == []


def test_parse_iso_defaults_to_utc_without_offset(spark):
    noon = datetime(2024, 6, 3, 12, tzinfo=UTC)
    expected = {
        "2024-06-03T12:00:00": noon,
        "2024-06-03T12:00": noon,
        "2024-06-03T14:00+02": noon,
        "2024-06-03T08:30:00-03:30": noon,
        "2024-06-03T12:00:00.99800Z": noon.replace(microsecond=998000),
        "2024-06-03T12:00:00,5Z": noon.replace(microsecond=500000),
        "20240603T120000Z": noon,
        "20240603T1330+0130": noon,
        "20240603T12:00:00": None,
        **dict.fromkeys(
            [
                "2024",
                "12:00:00",
                "2024-02-30T12:00:00",
                "03/06/2024 12.00",
                "now",
                "",
                None,
            ]
        ),
    }
    assert evaluate_expressions(spark, "string", expected, parse_iso(col("value"))) == [
        (time,) for time in expected.values()
    ]


def test_time_parts_ignore_session_time_zone(spark):
    times = [
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
        None,
    ]
    parts = time_parts("value").values()
    assert evaluate_expressions(
        spark, "timestamp", times, iso_text("value"), week_start("value"), *parts
    ) == [
        ("2024-03-10T02:30:00.000000", date(2024, 3, 4), "2024-03-10", 2, 30, 0),
        ("1969-12-31T23:59:59.000005", date(1969, 12, 29), "1969-12-31", 23, 59, 59),
        (None,) * 6,
    ]


def test_parse_number_accepts_only_decimal_strings(spark):
    expected = {
        "-4.5": -4.5,
        "+.5e1": 5.0,
        "7.": 7.0,
        **dict.fromkeys(["n/a", "NaN", "1f", "0x1p3", "", "1,5"]),
    }
    assert evaluate_expressions(
        spark, "string", expected, parse_number(col("value"))
    ) == [(n,) for n in expected.values()]


def test_deterministic_uuids_are_valid_and_differ_by_value_and_namespace(spark):
    rows = evaluate_expressions(
        spark,
        "int",
        [1, 1, 2],
        deterministic_uuid("a", "value"),
        deterministic_uuid("b", "value"),
    )
    assert rows[0] == rows[1]
    assert len({*rows[0], *rows[2]}) == 4
    assert {uuid.UUID(text).version for text in rows[0]} == {8}


def test_flatten_location_extracts_only_json_numbers(spark):
    expected = {
        '{"latitude":36.123456789012345,"longitude":-4}': (36.123456789012345, -4.0),
        '{"latitude":1e-3,"longitude":-0.5}': (0.001, -0.5),
        '{"latitude":036.5,"longitude":4.}': (None, None),
        '{"longitude": -4, "latitude": 36.5, "accuracy": 3}': (36.5, -4.0),
        '{"latitude": "36.5", "longitude": -4.5}': (None, -4.5),
        '{"Latitude": 1, "longitude": {"latitude": 2}}': (None, None),
        **dict.fromkeys(
            [
                '[{"latitude": 1}]',
                '{"latitude": 1} x',
                '{"latitude": 1',
                "no fix",
                "",
                None,
            ],
            (None, None),
        ),
    }
    df = make_table(
        spark, "location_json string", [{"location_json": text} for text in expected]
    )
    assert collect_tuples(flatten_location(df)) == list(expected.values())


def test_flatten_location_is_noop_without_location_column(spark):
    df = spark.range(1)
    assert flatten_location(df) is df


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-9, 9)
    | st.text('a"\\{}[],: é', max_size=4),
    lambda values: st.lists(values, max_size=2)
    | st.dictionaries(st.sampled_from("abc"), values, max_size=2),
    max_leaves=4,
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(st.sampled_from("abc"), JSON_VALUES, min_size=1),
        min_size=8,
        max_size=8,
    )
)
def test_object_parsing_matches_python_on_corrupted_json(spark, objects):
    # Simulate corruption: at each position, either truncate the string or delete one character.
    valid_texts = [json.dumps(value, ensure_ascii=False) for value in objects]
    texts = [
        text[:i] + suffix
        for text in valid_texts
        for i in range(len(text) + 1)
        for suffix in ("", text[i + 1 :])
    ]
    texts += [
        text + suffix
        for text in valid_texts
        for suffix in ('],"x":[', '],"closed":true}', '],"values":[{}', ",{}", "}")
    ]

    def get_expected_row(text):
        try:
            value = json.loads(text)
        except ValueError:
            return text, False, None
        is_object = isinstance(value, dict)
        return (
            text,
            is_object,
            value["a"] if is_object and isinstance(value.get("a"), str) else None,
        )

    df = make_table(spark, "text string", [{"text": text} for text in texts])
    parsed_df = with_json_object(
        df, "body", "text", "struct<a: string, b: string, c: int>", marked=True
    )
    result_df = parsed_df.select(
        "text", col("body").isNotNull(), json_string(col("body.a"))
    )
    assert collect_tuples(result_df) == [get_expected_row(text) for text in texts]
