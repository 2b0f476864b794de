"""Cluster rides by speed and acceleration."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
)

from roadbook.jobs import job
from roadbook.plans.tracks.motion import compute_accelerations
from roadbook.sources.tables import read_table
from roadbook.workspace import materialize

FEATURE_COLS = ("mean_speed", "max_speed", "mean_abs_accel")


def extract_features(points: DataFrame, min_steps: int = 10) -> DataFrame:
    """Compute speed and acceleration features for each track with at least ``min_steps`` acceleration samples."""
    return (
        compute_accelerations(points, longest_step_s=10)
        .rows.groupBy("track_id")
        .agg(
            count("acceleration").alias("n_steps"),
            avg("speed").alias("mean_speed"),
            F.max("speed").alias("max_speed"),
            avg(F.abs("acceleration")).alias("mean_abs_accel"),
        )
        .where(col("n_steps") >= min_steps)
        .drop("n_steps")
    )


def cluster_styles(
    points: DataFrame, n_clusters: int = 3, n_init: int = 2
) -> DataFrame:
    """Return each track's features and k-means ``style`` (0 is slowest), using the best of ``n_init`` fits."""
    tracks = materialize(extract_features(points))
    means, stddevs = tracks.agg(
        array(*map(avg, FEATURE_COLS)), array(*map(stddev_pop, FEATURE_COLS))
    ).first()
    if not any(stddevs):
        return tracks.withColumn("style", lit(0))

    z_scores = (
        (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(FEATURE_COLS, means, stddevs)
    )
    standardised = tracks.withColumn("features", array_to_vector(array(*z_scores)))
    candidates = (
        KMeans(k=n_clusters, seed=seed, maxIter=200, tol=1e-3).fit(standardised)
        for seed in range(n_init)
    )
    model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)

    centroids = model.clusterCenters()
    clusters_by_speed = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][0]
    )
    style = array_position(lit(clusters_by_speed), col("prediction")) - 1
    return model.transform(standardised).select(
        "track_id", *FEATURE_COLS, style.cast("int").alias("style")
    )


@job
def riding_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ride to one of three riding styles, ordered from slowest to fastest."""
    return cluster_styles(read_table(spark, data_dir, "track_points"))
