"""Parse raw API responses into typed readings and report on failed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.sinks.tables import materialize_table
from roadbook.sources.responses import SERVICES, parse_responses
from roadbook.sources.tables import read_table
from roadbook.workspace import new_run_path

_RESPONSE_COLS = ("response_id", "device_id", "requested_at")


def ingest_readings(responses: DataFrame, service: str, folder: str) -> DataFrame:
    """Parse one service's responses, write them to a table and return the valid readings.

    Valid responses go to the ``outcome=reading`` partition; the rest go to ``outcome=failed`` with their HTTP status.
    """
    parsed = parse_responses(responses.where(col("service") == service))
    outcome = (
        when(all_not_null(service), "reading").otherwise("failed").alias("outcome")
    )
    stored = materialize_table(
        parsed.select(*_RESPONSE_COLS, f"{service}.*", "http_status", outcome),
        folder,
        ["outcome"],
    )
    return stored.where(col("outcome") == "reading").drop("http_status", "outcome")


def count_failures(responses: DataFrame) -> DataFrame:
    """Count responses with no reading, by service and HTTP status.

    A null status means a timeout; 200 means an invalid response body.
    """
    parsed = parse_responses(responses.where(col("service").isin(*SERVICES)))
    return (
        parsed.where(col("weather").isNull() & col("air").isNull())
        .groupBy("service", "http_status")
        .agg(
            count("*").alias("n_responses"),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
    )


@job
def weather_response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract temperature, condition, wind and humidity from successful, complete weather responses."""
    return ingest_readings(
        read_table(spark, data_dir, "api_responses"),
        "weather",
        new_run_path(spark, "readings"),
    )


@job
def air_response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the air quality index from successful air responses that include one."""
    return ingest_readings(
        read_table(spark, data_dir, "api_responses"),
        "air",
        new_run_path(spark, "readings"),
    )


@job
def response_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed response counts by service and HTTP status."""
    return count_failures(read_table(spark, data_dir, "api_responses"))
