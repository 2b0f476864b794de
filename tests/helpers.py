"""Helpers for building small test tables and comparing results."""

import math
from datetime import UTC, datetime, timedelta
from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadbook.sources.tables import SCHEMAS, table_path

START_TIME = datetime(2024, 5, 6, 10, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after `START_TIME`."""
    return START_TIME + timedelta(seconds=seconds)


def make_table(spark, name_or_ddl: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of a named table or a DDL string. Columns omitted from a row are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(name_or_ddl, name_or_ddl)))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def load_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def group_rows(rows: list[dict], key: str, *order: str) -> dict[object, list[dict]]:
    """Group rows by ``key``, sorting each group by the ``order`` columns."""
    sorted_rows = sorted(
        rows, key=lambda row: [row[column] for column in (key, *order)]
    )
    return {
        value: list(group)
        for value, group in groupby(sorted_rows, key=lambda row: row[key])
    }


def has_valid_coordinates(row: dict) -> bool:
    latitude = row["latitude"]
    longitude = row["longitude"]
    return (
        None not in (latitude, longitude)
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(rows: DataFrame | pa.Table | list) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return (
        list(zip(*table.to_pydict().values()))
        if isinstance(table, pa.Table)
        else [tuple(row) for row in table]
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert rows match, ignoring order. Doubles may differ by ``tolerance``, relative or absolute; NaN equals NaN."""
    actual, expected = (
        sorted(collect_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, query)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        str(value) if value is not None else "\0"
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_key, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
