"""Forecast next week's traffic per camera as its baseline level times the network-wide weekly seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    datediff,
    lit,
    pmod,
    posexplode,
    var_pop,
    when,
)

from roadbook.functions.times import utc_date
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.dedupe import deduplicate_records
from roadbook.plans.models import DEFAULT_CUTOFF
from roadbook.sources.tables import read_table
from roadbook.workspace import materialize

DAYS_PER_WEEK = 7


def forecast_volumes(sightings: DataFrame, cutoff: date) -> DataFrame:
    """Return ``predicted`` and ``actual`` sighting counts for the seven days from ``cutoff``, per camera seen before it.

    All sightings before the cutoff are used for training. Dates are weighted by network-wide volume, so the empty years
    between a faulty clock's date and the real dates do not dilute the baseline levels.
    """
    day, volume = col("day"), col("n")
    days_from_cutoff = datediff(utc_date("event_time"), lit(cutoff)).alias("day")
    records = deduplicate_records(
        sightings.where(all_not_null("camera_id", "event_time")),
        "camera_id",
        days_from_cutoff,
    )
    daily_counts = materialize(
        records.where(day < DAYS_PER_WEEK)
        .groupBy("camera_id", "day")
        .agg(F.count("*").alias("n"))
    )

    effective_days, seasonal_factors = _estimate_weekly_seasonality(
        daily_counts.where(day < 0)
    )
    train_volume = when(day < 0, volume.cast("double"))
    actuals = (
        F.sum(when(day == horizon, volume).otherwise(0))
        for horizon in range(DAYS_PER_WEEK)
    )
    camera_stats = (
        daily_counts.groupBy("camera_id")
        .agg(
            (F.sum(train_volume) / effective_days).alias("mean"),
            (F.sum(train_volume * train_volume) / effective_days).alias("mean_square"),
            array(*actuals).alias("actuals"),
        )
        .where(all_not_null("mean"))
    )
    predicted = (
        _estimate_shrunk_mean(camera_stats, effective_days)
        * lit(seasonal_factors)[col("ahead")]
    )
    return camera_stats.select(
        "*", posexplode("actuals").alias("ahead", "actual")
    ).select(
        "camera_id",
        date_add(lit(cutoff), "ahead").alias("forecast_date"),
        "actual",
        predicted.alias("predicted"),
    )


def _estimate_weekly_seasonality(history: DataFrame) -> tuple[float, list[float]]:
    """Return the effective number of training days and each forecast day's seasonal factor (1 for unseen weekdays)."""
    total = col("total")
    daily_totals = history.groupBy("day").agg(F.sum("n").cast("double").alias("total"))
    weekday_stats = (
        daily_totals.groupBy(pmod("day", lit(DAYS_PER_WEEK)))
        .agg(F.sum(total), F.sum(total * total))
        .collect()
    )
    if not weekday_stats:
        return 1.0, [1.0] * DAYS_PER_WEEK
    _, n_sightings, sum_of_squares = map(sum, zip(*weekday_stats))
    weighted_mean = sum_of_squares / n_sightings
    weekday_means = {
        weekday: squares / count for weekday, count, squares in weekday_stats
    }
    return n_sightings / weighted_mean, [
        weekday_means.get(horizon, weighted_mean) / weighted_mean
        for horizon in range(DAYS_PER_WEEK)
    ]


def _estimate_shrunk_mean(camera_stats: DataFrame, effective_days: float) -> Column:
    """Shrink each camera's daily mean towards the global mean by the share of between-camera variance due to noise."""
    mean_daily_var = avg(col("mean_square") - col("mean") ** 2)
    global_mean, between_var, within_var = camera_stats.agg(
        avg("mean"), var_pop("mean"), mean_daily_var
    ).first()
    if not between_var or effective_days < 2:
        return col("mean")
    credibility = min(
        max(1 - within_var / (effective_days - 1) / between_var, 0.0), 1.0
    )
    return credibility * col("mean") + (1 - credibility) * global_mean


@job
def camera_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each camera's forecast and actual traffic volume for the week starting at the cutoff."""
    return forecast_volumes(
        read_table(spark, data_dir, "traffic_data"), DEFAULT_CUTOFF.date()
    )
