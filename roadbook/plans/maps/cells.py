"""Speed and activity by grid cell."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from roadbook.functions.places import has_gps_fix, grid_cell_columns, on_globe
from roadbook.functions.times import hour_of_day, utc_date
from roadbook.functions.values import has_valid_speed, all_not_null
from roadbook.jobs import job
from roadbook.sources.tables import read_table

_CELL_KEYS = ("cell_lat", "cell_lon")
_PERCENTILES = {"p50": 0.5, "p85": 0.85, "p95": 0.95}
# These give a rank error of 0.1% for percentiles and a standard error of 0.8% for distinct counts.
_PERCENTILE_ACCURACY = 1000
_SKETCH_LOG2_BUCKETS = 14


def aggregate_cell_speeds(points: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """Compute the mean speed per cell and hour of day, and its ratio to the cell's mean over all hours."""
    hourly_stats = (
        points.where(all_not_null("point_time") & on_globe() & has_valid_speed())
        .withColumns(
            {
                **grid_cell_columns(cells_per_degree),
                "hour_no": hour_of_day("point_time"),
            }
        )
        .groupBy(*_CELL_KEYS, "hour_no")
        .agg(
            count("*").alias("n_points"),
            count_distinct("track_id").alias("n_tracks"),
            avg("speed").alias("mean_speed"),
        )
    )
    # Each window partition has at most 24 rows, one per hour.
    cell_window = Window.partitionBy(*_CELL_KEYS)
    cell_mean_speed = F.sum(col("mean_speed") * col("n_points")).over(
        cell_window
    ) / F.sum("n_points").over(cell_window)
    return hourly_stats.withColumn(
        "speed_ratio", try_divide("mean_speed", cell_mean_speed)
    )


def estimate_speed_percentiles(
    points: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Estimate the median, 85th and 95th percentile speed per cell using mergeable, bounded-size quantile sketches."""
    estimates = percentile_approx(
        "speed", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    percentiles = (
        estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)
    )
    return (
        points.where(on_globe() & has_valid_speed())
        .withColumns(grid_cell_columns(cells_per_degree))
        .groupBy(*_CELL_KEYS)
        .agg(count("*").alias("n_points"), *percentiles)
    )


def estimate_active_devices(fixes: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Estimate daily and trailing 7-day distinct devices per cell. Weekly counts merge the daily HyperLogLog sketches."""
    daily_sketches = (
        fixes.where(all_not_null("device_id", "event_time") & has_gps_fix())
        .withColumns(grid_cell_columns(cells_per_degree))
        .groupBy(*_CELL_KEYS, utc_date("event_time").alias("day"))
        # Hash first so that an empty device id is counted; the sketch would otherwise skip it.
        .agg(
            hll_sketch_agg(xxhash64("device_id"), _SKETCH_LOG2_BUCKETS).alias("devices")
        )
    )
    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(*_CELL_KEYS, date_add("day", "days_later").alias("event_date"))
        .agg(
            F.max(when(col("days_later") == 0, hll_sketch_estimate("devices"))).alias(
                "devices_day"
            ),
            hll_sketch_estimate(hll_union_agg("devices")).alias("devices_week"),
        )
        .where(all_not_null("devices_day"))
    )


@job
def speed_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly speed heatmap on a grid of about 100 m, showing where and when traffic slows down."""
    return aggregate_cell_speeds(read_table(spark, data_dir, "track_points"))


@job
def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles on a grid of about 1 km."""
    return estimate_speed_percentiles(read_table(spark, data_dir, "track_points"))


@job
def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active devices on a grid of about 1 km."""
    return estimate_active_devices(read_table(spark, data_dir, "gps_data"))
