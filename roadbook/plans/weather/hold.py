"""Refresh weather and air quality every ten minutes, and forward-fill the last successful response in between.

A failed refresh still resets the interval, and each service is forward-filled independently.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, max_by, struct, when

from roadbook.functions.times import MINUTE
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.asof import asof_join
from roadbook.operators.scans import held
from roadbook.operators.series import Series
from roadbook.operators.sizing import ready_to_sample
from roadbook.operators.throttle import throttle, throttle_series
from roadbook.sources.responses import SERVICES, parse_responses
from roadbook.sources.tables import read_table
from roadbook.workspace import materialize

REFRESH_INTERVAL = 10 * MINUTE
CACHED_READING_COLS = ("weather.reading.*", "air.reading.*")

_POINT_KEYS = ["track_id", "point_no"]


def plan_refreshes(
    points: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    interval: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Select the timestamped points that trigger a refresh per device, track or file, numbered by ``refresh_no``."""
    return throttle(
        points.where(all_not_null("point_time")),
        by,
        order,
        "point_time",
        interval,
        "refresh_no",
    )


def join_latest_responses(
    refreshes: DataFrame, responses: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """As-of join each refresh to its device's latest response from each service, regardless of age or status.

    ``weather`` and ``air`` are structs of ``requested_at``, ``http_status`` and a ``reading`` that is null
    on failure. The result is materialized because callers read it more than once.
    """
    response_aggs = (
        max_by(
            struct("requested_at", "http_status", col(service).alias("reading")),
            when(col("service") == service, col("response_id")),
        ).alias(service)
        for service in SERVICES
    )
    grouped_responses = parse_responses(responses).groupBy(
        "device_id", col("requested_at").alias("point_time")
    )
    join_inputs = map(
        ready_to_sample, (refreshes, grouped_responses.agg(*response_aggs))
    )
    return materialize(asof_join(*join_inputs, ["device_id"], "point_time", identity))


def successful_response_columns() -> list[Column]:
    """Return the `join_latest_responses` service columns with failures set to null, so a forward fill skips them."""
    return [
        when(all_not_null(f"{service}.reading"), col(service)).alias(service)
        for service in SERVICES
    ]


def failed_refreshes(refresh_results: DataFrame) -> DataFrame:
    """Return one row per refresh and ``service`` with no reading; ``requested_at`` is null if no response matched."""
    attempts = (
        struct(
            lit(service).alias("service"),
            col(f"{service}.requested_at").alias("requested_at"),
            col(f"{service}.http_status").alias("http_status"),
            col(f"{service}.reading").isNull().alias("failed"),
        )
        for service in SERVICES
    )
    return (
        refresh_results.select("*", inline(array(*attempts)))
        .where("failed")
        .drop("failed", *SERVICES)
    )


def forward_fill_device_weather(
    points: DataFrame, responses: DataFrame, interval: timedelta = REFRESH_INTERVAL
) -> DataFrame:
    """Forward-fill each device's readings and their request times onto its timestamped points, across tracks."""
    timestamped_points = points.where(all_not_null("point_time")).select(
        *_POINT_KEYS, "device_id", "point_time"
    )
    series = Series.of(timestamped_points, ["device_id"], ["point_time", *_POINT_KEYS])
    refresh_results = join_latest_responses(
        throttle_series(series, "point_time", interval, "refresh_no"),
        responses,
        _POINT_KEYS,
    )
    updates = refresh_results.select(
        *timestamped_points.columns,
        struct(*successful_response_columns()).alias("answer"),
    )
    filled = series.with_notes(updates, "is_point").scan(
        **{name: held(f"answer.{name}") for name in SERVICES}
    )
    return filled.rows.where("is_point").select(
        *_POINT_KEYS,
        *CACHED_READING_COLS,
        *(
            col(f"{service}.requested_at").alias(f"{service}_at")
            for service in SERVICES
        ),
    )


@job
def weather_refresh_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the points at which each device calls the weather services, at least ten minutes apart."""
    points = read_table(spark, data_dir, "track_points")
    positions = points.select(
        *_POINT_KEYS, "device_id", "point_time", "latitude", "longitude"
    )
    return plan_refreshes(positions, ["device_id"], ["point_time", *_POINT_KEYS])


@job
def weather_sample_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each track point with the weather and air quality that its device last fetched successfully."""
    points = read_table(spark, data_dir, "track_points")
    return forward_fill_device_weather(
        points, read_table(spark, data_dir, "api_responses")
    )
