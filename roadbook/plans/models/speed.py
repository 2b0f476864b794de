"""Linear models of riding speed."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, struct, when

from roadbook.functions.times import seconds_between
from roadbook.functions.values import has_plausible_speed, is_finite, all_not_null
from roadbook.jobs import job
from roadbook.operators.dedupe import build_device_series
from roadbook.operators.least_squares import fit_least_squares
from roadbook.operators.scans import next_row, previous_row, running_count, running_sum
from roadbook.plans.models import DEFAULT_CUTOFF
from roadbook.plans.tracks.motion import STATIONARY_KMH
from roadbook.plans.weather.conditions import with_recent_weather
from roadbook.sources.tables import read_table
from roadbook.workspace import materialize

MAX_STEP_S = 120
_WEATHER_FEATURES = ("temperature", "wind_speed", "humidity")
_COEFFICIENT_SCHEMA = (
    "term string, coefficient double, n_fixes bigint, r_squared double"
)
# Number of fixes at which a device's own mean speed gets a weight of 0.5.
_SHRINKAGE_PRIOR_FIXES = 10


def predict_next_speed(
    fixes: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return predicted and actual next speeds for fixes from ``cutoff`` on with a next fix within ``MAX_STEP_S``.

    The features are the current and previous speed, a stationary flag, and the device's running mean speed.
    """
    history = build_device_series(fixes.where(has_plausible_speed()), "speed").scan(
        before=previous_row("event_time", "speed"),
        after=next_row("event_time", "speed"),
        n_fixes=running_count(),
        speed_sum=running_sum("speed"),
    )
    speed = col("speed")
    step_s = seconds_between("event_time", "after.event_time")
    has_recent_fix = seconds_between("before.event_time", "event_time") <= MAX_STEP_S
    features = {
        "speed": speed,
        "last_speed": when(has_recent_fix, col("before.speed")).otherwise(speed),
        "stands": (speed < STATIONARY_KMH).cast("double"),
        # These two features let the model shrink the mean of a device with few fixes towards the fleet mean.
        "own_mean": col("speed_sum") / (col("n_fixes") + _SHRINKAGE_PRIOR_FIXES),
        "fleet_share": _SHRINKAGE_PRIOR_FIXES
        / (col("n_fixes") + _SHRINKAGE_PRIOR_FIXES),
    }
    examples = materialize(
        history.rows.where((step_s > 0) & (step_s <= MAX_STEP_S))
        .withColumns(
            {
                **features,
                "next_speed": col("after.speed"),
                "known_at": col("after.event_time"),
            }
        )
        .select("id", "event_time", "known_at", "next_speed", *features)
    )
    model = fit_least_squares(
        examples.where(col("known_at") < cutoff), list(features), "next_speed"
    )
    predicted = (greatest(model.predict(), lit(0.0)) if model.n_rows else speed).alias(
        "predicted_speed"
    )
    return examples.where(col("event_time") >= cutoff).select(
        "id", "speed", "next_speed", predicted
    )


def regress_speed_on_weather(fixes: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the least-squares coefficients of speed on recent weather, or nulls if the solution is not unique."""
    valid_weather = weather.where(
        all_not_null("humidity") & is_finite("temperature") & is_finite("wind_speed")
    )
    speeds = (
        fixes.where(has_plausible_speed())
        .select("id", "device_id", "event_time", "speed")
        .dropna()
    )
    joined = with_recent_weather(speeds, valid_weather, struct(*_WEATHER_FEATURES))
    model = fit_least_squares(
        joined.where(all_not_null("reading")).select("speed", "reading.*"),
        _WEATHER_FEATURES,
        "speed",
    )

    is_valid_fit = model.is_unique and model.r_squared is not None
    fit_metrics = {
        "n_fixes": model.n_rows,
        "r_squared": model.r_squared if is_valid_fit else None,
    }
    terms = [
        {"term": term, "coefficient": value if is_valid_fit else None, **fit_metrics}
        for term, value in {"intercept": model.intercept, **model.slopes}.items()
    ]
    return fixes.sparkSession.createDataFrame(
        pa.Table.from_pylist(terms), _COEFFICIENT_SCHEMA
    )


@job
def next_speed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each rider's speed at the next GPS fix."""
    return predict_next_speed(read_table(spark, data_dir, "gps_data"))


@job
def speed_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress riding speed on temperature, wind speed and humidity."""
    fixes = read_table(spark, data_dir, "gps_data")
    return regress_speed_on_weather(fixes, read_table(spark, data_dir, "weather_data"))
