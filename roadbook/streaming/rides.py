"""Suspension events and weather enrichment for in-progress tracks. Each track's points arrive in order.

Per-track state is stored in a table versioned by micro-batch and prepended to the track's new points. This lets
micro-batches use the same operators as full tables, and a backlog skewed towards a single track is still
distributed across tasks.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
)

from roadbook.functions.places import TEST_ZONE, Zone
from roadbook.functions.times import DAY, shift_timestamp
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.asof import asof_join
from roadbook.operators.dedupe import latest_per_key
from roadbook.operators.lookup import lookup_join
from roadbook.operators.throttle import throttle
from roadbook.plans.weather.hold import (
    CACHED_READING_COLS,
    REFRESH_INTERVAL,
    join_latest_responses,
    successful_response_columns,
)
from roadbook.plans.zones.suspensions import (
    POINT_COLUMNS,
    SUSPENSION_INTERVAL,
    find_suspension_candidates,
)
from roadbook.sinks.tables import VersionedTable
from roadbook.sources.responses import READING_TYPES, SERVICES
from roadbook.sources.tables import read_table, stream_table
from roadbook.streaming.runtime import LiveTable, for_each_batch_range
from roadbook.workspace import materialize, new_run_path

_POINT_KEYS = ["track_id", "point_no"]
_POINT_SCHEMA = (
    "track_id bigint, point_no bigint, device_id string, point_time timestamp"
)
_CACHED_READINGS_SCHEMA = ", ".join(
    f"{service} struct<reading struct<{fields}>>"
    for service, fields in READING_TYPES.items()
)
_ENRICHED_SCHEMA = ", ".join(
    ["track_id bigint, point_no bigint, refreshed boolean", *READING_TYPES.values()]
)


def resume_throttle(
    points: DataFrame, last_accepted: DataFrame, interval: timedelta, seq_col: str
) -> DataFrame:
    """Throttle new points, continuing each track's timing and sequence numbers from earlier batches.

    Each track's last accepted point is replayed first, so it is accepted again and anchors the throttle interval.
    """
    combined = last_accepted.select(*points.columns).unionByName(points)
    accepted = throttle(
        combined, ["track_id"], ["point_no"], "point_time", interval, seq_col
    )
    with_offset = accepted.join(
        last_accepted.select("track_id", col(seq_col).alias("n_earlier")),
        "track_id",
        "left",
    )
    return with_offset.where(col("n_earlier").isNull() | (col(seq_col) > 1)).select(
        *points.columns,
        (col(seq_col) + coalesce(col("n_earlier") - 1, lit(0))).alias(seq_col),
    )


def emit_suspensions(
    points: DataFrame,
    folder: str,
    zone: Zone = TEST_ZONE,
    interval: timedelta = SUSPENSION_INTERVAL,
) -> LiveTable:
    """Append each track's suspensions to a table that also serves as the job's state."""
    schema = f"{_POINT_SCHEMA}, suspension_no bigint"
    table = VersionedTable(
        points.sparkSession, f"{folder}/suspensions", schema, sorted_by="track_id"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(
            table.read(before=batch_id, keys=batch.select("track_id")),
            ["track_id"],
            ["point_no"],
        )
        table.commit(
            batch_id, resume_throttle(batch, latest, interval, "suspension_no")
        )

    return LiveTable(
        for_each_batch_range(
            find_suspension_candidates(points, zone),
            col("point_no"),
            process_batch,
            folder,
        ),
        table.read,
    )


def enrich_with_weather(
    points: DataFrame,
    responses: Callable[[], DataFrame],
    folder: str,
    interval: timedelta = REFRESH_INTERVAL,
) -> LiveTable:
    """Append each timestamped point with its track's cached readings, once both services have provided one.

    ``responses`` reads the stored API responses. It is called for every micro-batch, so new responses are
    picked up immediately.
    """
    enriched = VersionedTable(points.sparkSession, f"{folder}/points", _ENRICHED_SCHEMA)
    state_schema = f"{_POINT_SCHEMA}, refresh_no bigint, {_CACHED_READINGS_SCHEMA}"
    state = VersionedTable(
        points.sparkSession,
        f"{folder}/tracks",
        state_schema,
        _get_latest_refreshes,
        "track_id",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state.has(batch_id):
            return
        previous_state = state.read(before=batch_id, keys=batch.select("track_id"))
        refresh_points = materialize(
            resume_throttle(batch, previous_state, interval, "refresh_no")
        )
        fetched = join_latest_responses(
            refresh_points,
            _find_candidate_responses(refresh_points, responses()),
            _POINT_KEYS,
        )
        refreshes = fetched.select(
            *refresh_points.columns, *successful_response_columns()
        ).to(previous_state.schema)
        readings = previous_state.unionByName(refreshes).select(
            *_POINT_KEYS, col("point_no").alias("refreshed_at"), *SERVICES
        )
        filled = asof_join(
            batch.select(*_POINT_KEYS), readings, ["track_id"], "point_no"
        ).where(all_not_null(*SERVICES))
        is_refreshed = (col("refreshed_at") == col("point_no")).alias("refreshed")
        enriched.commit(
            batch_id, filled.select(*_POINT_KEYS, is_refreshed, *CACHED_READING_COLS)
        )
        state.commit(batch_id, refreshes)

    valid_points = points.where(all_not_null("point_time")).select(*POINT_COLUMNS)
    return LiveTable(
        for_each_batch_range(valid_points, col("point_no"), process_batch, folder),
        enriched.read,
    )


def _find_candidate_responses(
    refreshes: DataFrame, responses: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Filter the responses to those that could match the refreshes, before any are parsed.

    Most matches fall within ``lookback``, which lets the scan skip older files. Only when a device and service
    have no recent response by the device's first refresh does it fall back to their latest older response.
    """
    bounds = (unix_micros(agg_fn("point_time")) for agg_fn in (F.min, F.max))
    start, end = (
        timestamp_micros(lit(epoch_us).cast("bigint"))
        for epoch_us in refreshes.agg(*bounds).first()
    )
    cutoff = shift_timestamp(start, -lookback)
    requested_at = col("requested_at")
    join_keys = ["device_id", "service"]
    first_refreshes = refreshes.groupBy("device_id").agg(
        F.min("point_time").alias("first_due")
    )
    first_refreshes = first_refreshes.withColumn(
        "service", explode(lit(list(SERVICES)))
    )

    recent = materialize(
        lookup_join(
            responses.where(requested_at.between(cutoff, end)),
            first_refreshes,
            join_keys,
            spread_by=["response_id"],
        )
    )
    unmatched = first_refreshes.join(
        recent.where(requested_at <= col("first_due")).select(*join_keys).distinct(),
        join_keys,
        "left_anti",
    )
    older = lookup_join(
        responses.where(requested_at < cutoff),
        unmatched,
        join_keys,
        spread_by=["response_id"],
    )
    return materialize(
        recent.unionByName(
            latest_per_key(older, join_keys, ["requested_at", "response_id"])
        ).drop("first_due")
    )


def _get_latest_refreshes(refreshes: DataFrame) -> DataFrame:
    """Return each track's latest refresh, with the last successful response from each service."""
    last_non_null_cols = (
        max_by(column, when(all_not_null(column), col("point_no"))).alias(column)
        for column in refreshes.drop("track_id").columns
    )
    return refreshes.groupBy("track_id").agg(*last_non_null_cols)


@job
def stream_suspension_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit suspensions for test drives in the test zone, throttled to one per track every five minutes."""
    points = stream_table(spark, data_dir, "track_points", keep_order=True)
    return emit_suspensions(points, new_run_path(spark, "suspensions")).catch_up()


@job
def stream_weather_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich live points with weather and air quality, refreshed every ten minutes and forward-filled on failure."""
    points = stream_table(spark, data_dir, "track_points", keep_order=True)
    read_responses = partial(read_table, spark, data_dir, "api_responses")
    return enrich_with_weather(
        points, read_responses, new_run_path(spark, "weather-hold")
    ).catch_up()
