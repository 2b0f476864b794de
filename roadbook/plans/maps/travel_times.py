"""Shortest travel time from the nearest geofence to each grid cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct

from roadbook.functions.places import grid_cell_columns, on_globe
from roadbook.functions.times import micros_between
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.ranking import min_median_max
from roadbook.operators.scans import next_row, previous_row
from roadbook.operators.shortest_paths import compute_shortest_path_costs
from roadbook.plans.tracks.motion import build_track_series
from roadbook.sources.tables import read_table

CELLS_PER_DEGREE = 500

_CELL_KEYS = ("cell_lat", "cell_lon")


def estimate_edge_costs(points: DataFrame) -> DataFrame:
    """Estimate each edge's ``cost`` as the median microseconds from entering a cell to entering the adjacent one."""
    valid_points = points.where(all_not_null("point_time") & on_globe()).withColumns(
        grid_cell_columns(CELLS_PER_DEGREE)
    )
    cell_entries = (
        build_track_series(valid_points, "point_time", *_CELL_KEYS)
        .scan(last_cell=previous_row(*_CELL_KEYS))
        .narrow_to(~col("last_cell").eqNullSafe(struct(*_CELL_KEYS)))
    )
    transitions = cell_entries.scan(
        after=next_row("point_time", *_CELL_KEYS)
    ).rows.select(
        *_CELL_KEYS,
        col("after.cell_lat").alias("to_lat"),
        col("after.cell_lon").alias("to_lon"),
        micros_between("point_time", "after.point_time").alias("micros"),
    )
    cell_distance = greatest(
        F.abs(col("to_lat") - col("cell_lat")), F.abs(col("to_lon") - col("cell_lon"))
    )
    edge_keys = [*_CELL_KEYS, "to_lat", "to_lon"]
    duration_stats = min_median_max(
        transitions.where((cell_distance == 1) & (col("micros") > 0)),
        edge_keys,
        "micros",
    )
    return duration_stats.select(*edge_keys, col("median").alias("cost"))


def compute_shortest_travel_times(points: DataFrame, geofences: DataFrame) -> DataFrame:
    """Compute travel time in seconds from the nearest geofence centre to each cell reachable over observed edges."""
    sources = geofences.where(on_globe()).withColumns(
        grid_cell_columns(CELLS_PER_DEGREE)
    )
    return compute_shortest_path_costs(sources, estimate_edge_costs(points)).select(
        *_CELL_KEYS, (col("cost") / 1e6).alias("travel_s")
    )


@job
def travel_time_from_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from any geofence to each cell, over streets that riders have used."""
    return compute_shortest_travel_times(
        read_table(spark, data_dir, "track_points"),
        read_table(spark, data_dir, "geofences"),
    )
