"""Edge-case variants of the sample tables. All data corruption here is synthetic, injected for testing."""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roadbook.records import RECORD_TYPES
from roadbook.sources.tables import SCHEMAS, table_path

EDGE_CASE_NUMBERS = (math.nan, math.inf, -math.inf, -0.0, 1e12)
EDGE_CASE_STRINGS = ("", " ", "É a", "\U0001f6f5", "￿")
EDGE_CASE_PAYLOADS = (
    b'{"id": "a"} and more',
    b'{"id": "a"}{"id": "b"}',
    b'[{"id": "a"}]',
    b"{'id': 'a'}",
    b'{"id": "\xff"}',
    b"null",
    b" ",
    b'{"id": 7, "deviceId": {"b": 1, "a": [true]}, "timestamp": 1717400000, "year": 2024.0, "speed": 1e1}',
    b'{"id": "b", "deviceId": null, "deviceID": "d", "timestamp": "2024-02-30T10:00:00", "humidity": 3000000000}',
    b'{"id": "c", "deviceId": "d", "timestamp": "2024-06-03T10:00:00", "speed": "NaN", "location": "x"}',
)
NULLABLE_COLUMNS = {
    "track_points": ("point_time", "elevation", "speed", "step_km"),
    "api_responses": ("http_status", "body_json"),
    "geofences": ("latitude", "longitude", "radius_km"),
    **{
        name: tuple(field.column for field in record.fields)
        for name, record in RECORD_TYPES.items()
    },
}


def write_empty_tables(source: str, target: Path) -> str:
    """Write an empty copy of every table, preserving its schema."""
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(table_path(source, name)).empty_table(),
            table_path(str(target), name),
        )
    return str(target)


def write_edge_case_tables(source: str, target: Path) -> str:
    """Write tables with skewed keys, ties, nulls, edge-case values and many duplicates, shuffled across files."""
    for name in SCHEMAS:
        table = pq.read_table(table_path(source, name))
        rows = [_corrupt_row(name, row) for row in table.to_pylist()]
        if name in RECORD_TYPES:
            rows += [
                next(row for row in rows if row["device_id"] and row["event_time"])
            ] * (len(rows) // 2)
        if name == "geofences":
            rows += [
                {
                    "fence_id": -1,
                    "latitude": 36.0,
                    "longitude": -4.4,
                    "radius_km": 79.0,
                },
                {
                    "fence_id": -2,
                    "latitude": -20.0,
                    "longitude": 60.0,
                    "radius_km": 30000.0,
                },
            ]
        random.Random(name).shuffle(rows)
        table_dir = Path(table_path(str(target), name))
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(target)


def _corrupt_row(table_name: str, row: dict) -> dict:
    """Corrupt a row in place. The RNG is seeded from the row's contents, so duplicates remain identical."""
    rng = random.Random(repr(row))
    for key in ("device_id", "incident_id", "camera_id"):
        if row.get(key) and random.Random(row[key]).random() < 0.3:
            row[key] = "shared id"
    if "track_id" in row and random.Random(row["track_id"]).random() < 0.3:
        row["point_no"] += random.Random(row["track_id"]).randrange(10**9) * 10**6
        row["track_id"] = -1
    if table_name == "topic_messages" and rng.random() < 0.05:
        row["msg_value"] = rng.choice(EDGE_CASE_PAYLOADS)

    for column, value in row.items():
        if isinstance(value, float) and rng.random() < 0.01:
            row[column] = rng.choice(EDGE_CASE_NUMBERS)
        elif column in NULLABLE_COLUMNS.get(table_name, ()) and rng.random() < 0.02:
            row[column] = None
        elif isinstance(value, str) and column != "id" and rng.random() < 0.01:
            row[column] = rng.choice(EDGE_CASE_STRINGS)
        elif (
            column in ("event_time", "point_time", "requested_at")
            and value
            and rng.random() < 0.3
        ):
            granularity_s = 10 if column == "point_time" else 60
            row[column] = value - timedelta(
                seconds=value.second % granularity_s, microseconds=value.microsecond
            )
    return row
