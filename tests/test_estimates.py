"""Test sketches against exact results, and models against simple baselines on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from roadbook.plans.fleet.faults import shared_device_ids
from roadbook.plans.maps.cells import (
    approx_active_devices,
    approx_speed_percentiles,
    estimate_active_devices,
)
from roadbook.plans.models import DEFAULT_CUTOFF
from roadbook.plans.models.camera_volume import camera_volume_forecast, forecast_volumes
from roadbook.plans.models.riding_styles import FEATURE_COLS, riding_style_clusters
from roadbook.plans.models.speed import (
    next_speed_model,
    predict_next_speed,
    speed_weather_regression,
)
from roadbook.plans.models.suspension_risk import (
    score_suspension_risk,
    suspension_risk_model,
)
from roadbook.sources.tables import read_table
from tests.helpers import (
    START_TIME,
    assert_same_rows,
    has_valid_coordinates,
    load_rows,
    make_table,
    run_sql,
    collect_tuples,
)

PLAUSIBLE_FIXES_SQL = """
    SELECT DISTINCT id, device_id, event_time, speed FROM gps_data
    WHERE id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL AND speed BETWEEN 0 AND 250
"""


def cell(row):
    return math.floor(row["latitude"] * 100), math.floor(row["longitude"] * 100)


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    speeds_by_cell = defaultdict(list)
    for point in load_rows(data_dir, "track_points"):
        if (
            has_valid_coordinates(point)
            and point["speed"] is not None
            and 0 <= point["speed"] < math.inf
        ):
            speeds_by_cell[cell(point)].append(point["speed"])
    estimates = collect_tuples(approx_speed_percentiles(spark, data_dir))
    assert {row[:3] for row in estimates} == {
        (*cell_id, len(values)) for cell_id, values in speeds_by_cell.items()
    }
    for lat, lon, n, *percentiles in estimates:
        values = np.array(speeds_by_cell[lat, lon])
        for quantile, estimate in zip((0.5, 0.85, 0.95), percentiles):
            assert (values < estimate).sum() <= (quantile + 0.01) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * n - 1


def test_approx_device_counts_are_exact_at_low_cardinality(spark, data_dir):
    seen = defaultdict(set)
    for fix in load_rows(data_dir, "gps_data"):
        if (
            fix["device_id"] is not None
            and fix["event_time"]
            and has_valid_coordinates(fix)
        ):
            if (fix["latitude"], fix["longitude"]) != (0, 0):
                seen[cell(fix), fix["event_time"].date()].add(fix["device_id"])
    expected = [
        (
            *cell_id,
            day,
            len(devices),
            len(
                set().union(
                    *(seen.get((cell_id, day - timedelta(n)), ()) for n in range(7))
                )
            ),
        )
        for (cell_id, day), devices in seen.items()
    ]
    assert_same_rows(approx_active_devices(spark, data_dir), expected)


def test_approx_device_counts_are_within_tolerance_at_high_cardinality(spark):
    constant_cols = {
        "latitude": lit(1.0),
        "longitude": lit(1.0),
        "event_time": lit(START_TIME),
    }
    fixes_df = spark.range(200_000).withColumns(
        {"device_id": col("id").cast("string"), **constant_cols}
    )
    assert estimate_active_devices(fixes_df).first()[-2:] == pytest.approx(
        (200_000, 200_000), rel=0.03
    )


def test_only_default_device_id_is_flagged_as_shared(spark, large_dir):
    assert collect_tuples(shared_device_ids(spark, large_dir).select("device_id")) == [
        ("unit-0000000",)
    ]


def test_regression_matches_numpy(spark, data_dir):
    query = f"""
        SELECT speed, 1, temperature, wind_speed, humidity
        FROM ({PLAUSIBLE_FIXES_SQL}) g
        JOIN weather_data w USING (device_id)
        WHERE w.event_time BETWEEN g.event_time - INTERVAL 10 MINUTE AND g.event_time
            AND isfinite(temperature) AND isfinite(wind_speed) AND humidity IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY (w.event_time, temperature, wind_speed, humidity) DESC) = 1
    """
    data = np.array(collect_tuples(run_sql(data_dir, query)))
    speed = data[:, 0]
    scale = np.abs(data[:, 1:]).max(axis=0)
    coefficients, (residual,), *_ = np.linalg.lstsq(data[:, 1:] / scale, speed)
    fit_stats = (len(data), float(1 - residual / (len(data) * speed.var())))
    terms = zip(
        ("intercept", "temperature", "wind_speed", "humidity"),
        (coefficients / scale).tolist(),
    )
    assert_same_rows(
        speed_weather_regression(spark, data_dir),
        [(*term, *fit_stats) for term in terms],
    )


def test_next_speed_is_predicted_for_every_holdout_example(spark, awkward_dir):
    query = f"""
        SELECT id, speed, lead(speed) OVER w FROM ({PLAUSIBLE_FIXES_SQL})
        WINDOW w AS (PARTITION BY device_id ORDER BY event_time, id)
        QUALIFY event_time >= '2024-05-27'
            AND lead(epoch_us(event_time)) OVER w - epoch_us(event_time) BETWEEN 1 AND 120000000
    """
    predictions_df = next_speed_model(spark, awkward_dir)
    assert_same_rows(
        predictions_df.drop("predicted_speed"), run_sql(awkward_dir, query)
    )
    assert all(0 <= row[-1] <= 250 for row in collect_tuples(predictions_df))


def test_next_speed_outperforms_baselines(spark, large_dir):
    pdf = next_speed_model(spark, large_dir).toPandas()
    model_rmse = rmse(pdf.predicted_speed - pdf.next_speed)
    assert model_rmse <= 0.85 * rmse(pdf.speed - pdf.next_speed)
    assert model_rmse < pdf.next_speed.std(ddof=0)


def test_next_speed_does_not_leak_future_data(spark, sample_dir):
    fixes_df = read_table(spark, sample_dir, "gps_data")
    early_rows = collect_tuples(
        predict_next_speed(
            fixes_df.where(col("event_time") < DEFAULT_CUTOFF + timedelta(days=3))
        )
    )
    early_ids = {row[0] for row in early_rows}
    assert early_ids
    assert_same_rows(
        [
            row
            for row in collect_tuples(predict_next_speed(fixes_df))
            if row[0] in early_ids
        ],
        early_rows,
    )


def test_suspension_risk_meets_minimum_auc(spark, large_dir):
    pdf = suspension_risk_model(spark, large_dir).toPandas()
    differences = np.subtract.outer(
        pdf.risk[pdf.suspended].to_numpy(), pdf.risk[~pdf.suspended].to_numpy()
    )
    assert (1 + np.sign(differences).mean()) / 2 >= 0.65


def test_suspension_risk_scores_every_holdout_record_without_label_leakage(
    spark, awkward_dir
):
    failures_df, *other_dfs = (
        read_table(spark, awkward_dir, name)
        for name in ("failures_data", "gps_data", "weather_data")
    )
    holdout_df = failures_df.where(col("event_time") >= DEFAULT_CUTOFF).dropna(
        subset=["id", "device_id", "num_failures"]
    )
    risks_df = score_suspension_risk(failures_df, *other_dfs).select("id", "risk")
    assert_same_rows(
        risks_df.where(col("risk").between(0, 1)).select("id"),
        holdout_df.select("id").distinct(),
    )

    relabelled_df = failures_df.where(col("event_time") < DEFAULT_CUTOFF).union(
        holdout_df.withColumn("num_failures", lit(9))
    )
    assert_same_rows(
        score_suspension_risk(relabelled_df, *other_dfs).select("id", "risk"), risks_df
    )


def test_camera_forecast_outperforms_baselines(spark, large_dir):
    sightings = {
        row["id"]: row
        for row in load_rows(large_dir, "traffic_data")
        if row["id"] and row["event_time"]
    }
    counts = Counter(
        (row["camera_id"], row["event_time"].date())
        for row in sightings.values()
        if row["camera_id"]
    )
    pdf = camera_volume_forecast(spark, large_dir).toPandas()
    assert len(pdf) == 7 * len(
        {camera for camera, day in counts if day < DEFAULT_CUTOFF.date()}
    )
    assert pdf.actual.tolist() == [
        counts[key] for key in zip(pdf.camera_id, pdf.forecast_date)
    ]

    last_week = [
        counts[camera, day - timedelta(7)]
        for camera, day in zip(pdf.camera_id, pdf.forecast_date)
    ]
    assert rmse(pdf.predicted - pdf.actual) < min(
        0.9 * rmse(last_week - pdf.actual), rmse(pdf.actual)
    )


def test_camera_forecast_does_not_leak_future_data(spark, awkward_dir):
    sightings_df = read_table(spark, awkward_dir, "traffic_data")
    history_df = sightings_df.where(col("event_time") < DEFAULT_CUTOFF)
    assert_same_rows(
        *(
            forecast_volumes(df, DEFAULT_CUTOFF.date()).drop("actual")
            for df in (sightings_df, history_df)
        )
    )


def test_camera_forecast_uses_old_history_and_tolerates_clock_reset(spark):
    times = [
        START_TIME + timedelta(hours=hour) for hour in range(-10, 14 * 24 - 10)
    ] + [START_TIME.replace(year=1999)]
    rows = [
        {"id": str(index), "camera_id": "old", "event_time": time}
        for index, time in enumerate(times)
    ]
    forecast_df = forecast_volumes(
        make_table(spark, "traffic_data", rows),
        (START_TIME + timedelta(days=400)).date(),
    )
    assert [row.predicted for row in forecast_df.collect()] == pytest.approx(
        [24] * 7, rel=0.03
    )


def test_riding_style_features_match_sql(spark, awkward_dir):
    query = """
        SELECT track_id, avg(speed), max(speed), avg(change / seconds) FILTER (seconds > 0 AND seconds <= 10)
        FROM (
            SELECT *, abs(speed - lag(speed) OVER w) / 3.6 AS change,
                (epoch_us(point_time) - lag(epoch_us(point_time)) OVER w) / 1e6 AS seconds
            FROM track_points WHERE point_time IS NOT NULL AND speed BETWEEN 0 AND 250
            WINDOW w AS (PARTITION BY track_id ORDER BY point_no)
        )
        GROUP BY track_id HAVING count(*) FILTER (seconds > 0 AND seconds <= 10) >= 10
    """
    assert_same_rows(
        riding_style_clusters(spark, awkward_dir).drop("style"),
        run_sql(awkward_dir, query),
    )


def test_riding_style_clusters_converge_with_lower_inertia_than_speed_terciles(
    spark, large_dir
):
    pdf = riding_style_clusters(spark, large_dir).toPandas()
    features = pdf[list(FEATURE_COLS)]
    z_scores = (features - features.mean()) / features.std(ddof=0)
    centroids = z_scores.groupby(pdf["style"]).mean()
    assert centroids.index.tolist() == [0, 1, 2]
    assert centroids.mean_speed.is_monotonic_increasing

    nearest_centroid = (
        np.square(z_scores.to_numpy()[:, None] - centroids.to_numpy())
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert np.mean(nearest_centroid == pdf["style"]) >= 0.98

    def compute_inertia(labels):
        return (
            np.square(z_scores - z_scores.groupby(labels).transform("mean"))
            .to_numpy()
            .sum()
        )

    assert compute_inertia(pdf["style"]) < compute_inertia(
        (pdf.mean_speed.rank(method="first") - 1) * 3 // len(pdf)
    )
