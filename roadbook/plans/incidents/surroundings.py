"""Spatial analysis of incidents: hotspots and nearby devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, struct

from roadbook.functions.geodesy import POSITION_COLUMNS, place
from roadbook.functions.json_text import flatten_location
from roadbook.functions.places import has_gps_fix, grid_cell_columns
from roadbook.functions.times import MINUTE
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.components import connected_components
from roadbook.operators.dedupe import deduplicate_records
from roadbook.operators.proximity import Proximity
from roadbook.operators.scans import aggregate_over_key
from roadbook.operators.series import Series
from roadbook.plans.incidents.lifecycle import (
    ACTIVE,
    get_first_reports,
    is_incident_report,
    has_incident_type,
)
from roadbook.sources.tables import read_table
from roadbook.workspace import materialize

WITNESS_PROXIMITY = Proximity(radius_m=500.0, interval=2 * MINUTE)

# A cell's id is cell_lat * _GRID_ROW_STRIDE + cell_lon, so its neighbours' ids are at fixed offsets.
_GRID_ROW_STRIDE = 2**32
_SELF_AND_FORWARD_NEIGHBOUR_OFFSETS = (
    0,
    1,
    _GRID_ROW_STRIDE - 1,
    _GRID_ROW_STRIDE,
    _GRID_ROW_STRIDE + 1,
)


def find_nearby_devices(
    reports: DataFrame, fixes: DataFrame, proximity: Proximity = WITNESS_PROXIMITY
) -> DataFrame:
    """For each active report, count the other devices nearby and find the nearest one."""
    columns = ("device_id", "event_time", *POSITION_COLUMNS)
    is_valid = all_not_null("device_id", "event_time") & has_gps_fix()
    active_reports = reports.where(
        (col("incident_status") == ACTIVE) & has_incident_type()
    )
    report_positions = deduplicate_records(
        flatten_location(active_reports).where(is_valid), *columns
    )
    device_positions = fixes.where(is_valid).select(*columns).distinct()
    report_positions, device_positions = (
        df.withColumn("place", place()).drop(*POSITION_COLUMNS)
        for df in (report_positions, device_positions)
    )
    nearby_stats = proximity.company(
        report_positions, device_positions, identity="id", party="device_id"
    )
    return nearby_stats.toDF("id", "n_nearby", "nearest_device_id", "nearest_m")


def find_hotspots(
    reports: DataFrame, cells_per_degree: int = 500, min_incidents: int = 2
) -> DataFrame:
    """Count incidents per grid cell and cluster adjacent cells with at least ``min_incidents`` into hotspots.

    Each hotspot is identified by its minimum ``(cell_lat, cell_lon)``.
    """
    located_reports = flatten_location(reports.where(is_incident_report())).where(
        has_gps_fix()
    )
    cells = materialize(
        get_first_reports(located_reports, *POSITION_COLUMNS)
        .withColumns(grid_cell_columns(cells_per_degree))
        .groupBy("cell_lat", "cell_lon")
        .agg(count("*").alias("n_incidents"))
        .withColumn("node", col("cell_lat") * _GRID_ROW_STRIDE + col("cell_lon"))
    )
    is_dense = col("n_incidents") >= min_incidents
    dense_cells = cells.where(is_dense)
    neighbour_ids = array(
        *(col("node") + offset for offset in _SELF_AND_FORWARD_NEIGHBOUR_OFFSETS)
    )
    edges = dense_cells.select(
        col("node").alias("a"), explode(neighbour_ids).alias("b")
    )
    clustered_cells = dense_cells.join(
        connected_components(
            edges.join(dense_cells.select(col("node").alias("b")), "b")
        ),
        "node",
    )

    with_totals = Series.of(clustered_cells, ["component"], ["node"]).scan(
        spot=aggregate_over_key(
            F.min,
            struct(
                col("cell_lat").alias("spot_lat"), col("cell_lon").alias("spot_lon")
            ),
        ),
        spot_incidents=aggregate_over_key(F.sum, "n_incidents"),
    )
    hotspot_cells = with_totals.rows.select(
        "cell_lat", "cell_lon", "n_incidents", "spot.*", "spot_incidents"
    )
    return hotspot_cells.unionByName(
        cells.where(~is_dense).drop("node"), allowMissingColumns=True
    )


@job
def incident_nearby_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential witnesses and first responders: devices within 500 m and two minutes of each active report."""
    reports = read_table(spark, data_dir, "emergency_data")
    return find_nearby_devices(reports, read_table(spark, data_dir, "gps_data"))


@job
def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots: clusters of adjacent grid cells with recurring incidents."""
    return find_hotspots(read_table(spark, data_dir, "emergency_data"))
