"""Batch jobs, grouped by domain. A ``.sql`` file next to a job holds the equivalent DuckDB query used in tests."""
