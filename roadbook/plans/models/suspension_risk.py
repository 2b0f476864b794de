"""Model the probability that a test drive tick ends in a suspension."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    lower,
    struct,
    trim,
    when,
)

from roadbook.functions.json_text import flatten_location
from roadbook.functions.places import TEST_ZONE
from roadbook.functions.times import MINUTE, micros, micros_between
from roadbook.functions.values import finite, has_plausible_speed, all_not_null
from roadbook.jobs import job
from roadbook.operators.asof import asof_join
from roadbook.plans.models import DEFAULT_CUTOFF
from roadbook.plans.weather.conditions import MAX_READING_AGE
from roadbook.sources.tables import read_table
from roadbook.workspace import materialize

POOR_WEATHER = ("mist", "drizzle", "rain", "thunderstorm", "snow")

_TICK_KEYS = ("device_id", "event_time")
_MAX_FIX_AGE = 2 * MINUTE
_GALE_MS = 20.0


def build_tick_features(
    failures: DataFrame, fixes: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return each tick with its ``suspended`` label and a point-in-time correct ``features`` array."""
    ticks = failures.where(all_not_null("id", *_TICK_KEYS, "num_failures")).select(
        "id", *_TICK_KEYS, (col("num_failures") > 0).alias("suspended"), "location_json"
    )
    is_poor_weather = (
        lower(trim("weather_condition")).isin(*POOR_WEATHER).alias("is_poor")
    )
    speed_readings = fixes.where(has_plausible_speed()).select(
        *_TICK_KEYS, struct("event_time", "speed").alias("fix")
    )
    weather_readings = weather.select(
        *_TICK_KEYS,
        struct("event_time", is_poor_weather, finite("wind_speed").alias("wind")).alias(
            "sky"
        ),
    )
    readings = speed_readings.unionByName(
        weather_readings, allowMissingColumns=True
    ).where(all_not_null(*_TICK_KEYS))

    def null_if_stale(reading_col: str, max_age: timedelta) -> Column:
        return when(
            micros_between(f"{reading_col}.event_time", "event_time")
            <= micros(max_age),
            col(reading_col),
        )

    recent_fix = null_if_stale("fix", _MAX_FIX_AGE)
    recent_weather = null_if_stale("sky", MAX_READING_AGE)
    clipped_wind = least(greatest(recent_weather["wind"], lit(0.0)), lit(_GALE_MS))
    features = (
        recent_fix["speed"],
        recent_fix.isNull(),
        recent_weather["is_poor"],
        clipped_wind,
        TEST_ZONE.contains(),
    )
    return flatten_location(
        asof_join(ticks, readings, ["device_id"], "event_time", ["id"], has_copies=True)
    ).select(
        "id",
        "event_time",
        "suspended",
        array(
            *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
        ).alias("features"),
    )


def score_suspension_risk(
    failures: DataFrame,
    fixes: DataFrame,
    weather: DataFrame,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Fit a logistic regression on the ticks before ``cutoff`` and predict ``risk`` for the remaining ticks."""
    ticks = materialize(build_tick_features(failures, fixes, weather)).withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": col("suspended").cast("double"),
        }
    )
    train_df = ticks.where(col("event_time") < cutoff)
    test_df = ticks.where(col("event_time") >= cutoff)
    n_ticks, n_suspended = train_df.agg(count("*"), count_if("suspended")).first()
    if not 0 < n_suspended < n_ticks:
        return test_df.select(
            "id", "suspended", lit((n_suspended + 1) / (n_ticks + 2)).alias("risk")
        )

    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_df)
    return model.transform(test_df).select(
        "id", "suspended", vector_to_array(col("probability"))[1].alias("risk")
    )


@job
def suspension_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a risk model on the speed, weather and location of past test drives, then score later ticks."""
    return score_suspension_risk(
        read_table(spark, data_dir, "failures_data"),
        read_table(spark, data_dir, "gps_data"),
        read_table(spark, data_dir, "weather_data"),
    )
