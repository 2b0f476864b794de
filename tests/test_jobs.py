"""Test each job against its DuckDB reference query and on empty tables."""

import re
from pathlib import Path

import pytest

from roadbook.jobs import all_jobs
from roadbook.sql_files import load_sql, sql_paths
from tests.helpers import assert_matches_sql

JOBS = all_jobs()
# Expected row counts for jobs that have no reference query and return rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "catalog_register_tables": 39,
    "stored_table_profile": 47,
    "speed_weather_regression": 4,
}


@pytest.mark.parametrize("name", [name for name in JOBS if name in sql_paths()])
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, load_sql(name))


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if name in sql_paths():
        assert_matches_sql(result_df, empty_dir, load_sql(name))
    else:
        assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
