"""Infer a street network from GPS tracks alone and map-match every track to it.

Uses intersection linking (Karagiorgou and Pfoser, 2012): junctions are detected where riders turn, and a street
is an edge between two nodes that a track visited consecutively. Nodes are either junctions or unmatched endpoints:
locations away from any junction where a recording starts, stops or has a gap.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    create_map,
    explode,
    greatest,
    lit,
    percentile_approx,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from roadbook.functions.geodesy import (
    POSITION_COLUMNS,
    planar_distance_m,
    place,
    position_from_struct,
)
from roadbook.functions.places import grid_cell_columns
from roadbook.functions.times import seconds_between
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.proximity import CircleIndex
from roadbook.operators.scans import next_row, previous_row, running_count
from roadbook.operators.series import Series
from roadbook.plans.tracks.manoeuvres import MAX_LEG_M, find_bends, extract_waypoints
from roadbook.sources.tables import read_table
from roadbook.workspace import materialize

JUNCTION_RADIUS_M = 25.0
# Cells are about 28 m wide. Junctions are at least three cells apart.
_CELLS_PER_DEGREE = 4000
_PEAK_RADIUS_CELLS = 2
# Below this ratio of turns to passing tracks, the turns are treated as noise or a driveway.
_MIN_TURNING_RATIO = 0.05
_PROBE_SPACING_M = 20.0
# Unmatched endpoints in the same cell of about 110 m are merged into one node.
_ENDPOINT_CELLS_PER_DEGREE = 1000

_CELL_KEYS = ("cell_lat", "cell_lon")


def locate_junctions(turns: DataFrame) -> DataFrame:
    """Find local maxima of turn density, each positioned at the centroid of its ``n_turns`` surrounding turns."""
    sum_exprs = (
        F.sum("n_turns").alias("n_turns"),
        *(F.sum(axis).alias(axis) for axis in POSITION_COLUMNS),
    )
    cells = (
        turns.withColumns({**grid_cell_columns(_CELLS_PER_DEGREE), "n_turns": lit(1)})
        .groupBy(*_CELL_KEYS)
        .agg(*sum_exprs)
    )
    smoothed = (
        _explode_to_neighbour_cells(cells, reach=1).groupBy(*_CELL_KEYS).agg(*sum_exprs)
    )

    # Break ties by grid position so that strength is unique within each neighbourhood.
    width = 2 * _PEAK_RADIUS_CELLS + 1
    grid_row, grid_col = (pmod(axis, lit(width)) for axis in _CELL_KEYS)
    candidates = materialize(
        smoothed.withColumn(
            "strength", (col("n_turns") * width + grid_row) * width + grid_col
        )
    )
    neighbours = _explode_to_neighbour_cells(
        candidates.select(*_CELL_KEYS, "strength"), _PEAK_RADIUS_CELLS
    )
    peaks = candidates.join(
        neighbours.groupBy(*_CELL_KEYS).agg(F.max("strength").alias("strength")),
        [*_CELL_KEYS, "strength"],
    )
    centroid = ((col(axis) / col("n_turns")).alias(axis) for axis in POSITION_COLUMNS)
    return peaks.select(
        concat_ws("/", *_CELL_KEYS).alias("junction_id"), *centroid, "n_turns"
    )


def _explode_to_neighbour_cells(cells: DataFrame, reach: int) -> DataFrame:
    """Replicate each row to all cells within ``reach`` grid rows and columns."""
    for axis in _CELL_KEYS:
        cells = cells.withColumn(
            axis, explode(sequence(col(axis) - reach, col(axis) + reach))
        )
    return cells


def match_to_streets(points: DataFrame) -> DataFrame:
    """Return one row per passage (a track's traversal of a street), with the street's start and end nodes.

    A track's passages are contiguous from its first point to its last. The street is null across a recording gap and
    for a stationary track. The duration is null if the timestamps are missing or out of order.
    """
    waypoints = extract_waypoints(points).stored()
    turns = find_bends(waypoints).where(
        col("manoeuvre").isin("left_turn", "right_turn")
    )
    junctions = materialize(
        locate_junctions(turns).withColumn("radius_m", lit(JUNCTION_RADIUS_M))
    )
    probes = _probes(waypoints.rows)
    junction_passes = _find_junction_passes(probes, junctions).withColumnRenamed(
        "junction_id", "node_id"
    )
    unmatched_endpoints = probes.where("is_end").join(
        junction_passes.where("is_end"), ["track_id", "odometer_m"], "left_anti"
    )
    return _build_passages(
        junction_passes.unionByName(
            _endpoints_to_nodes(unmatched_endpoints), allowMissingColumns=True
        ),
        points,
    )


def _probes(waypoints: DataFrame) -> DataFrame:
    """Interpolate probe points along each leg, spaced closely enough that no junction is skipped."""
    n_probes = greatest(ceil(col("leg_m") / _PROBE_SPACING_M), lit(1))

    def interpolate(column: str) -> Column:
        leg_delta = zeroifnull(col(column) - col(f"before.{column}"))
        return (col(column) - leg_delta * col("probe") / n_probes).alias(column)

    probes = waypoints.withColumn("probe", explode(sequence(lit(0), n_probes - 1)))
    is_segment_end = ~(
        planar_distance_m(POSITION_COLUMNS, position_from_struct("after")) <= MAX_LEG_M
    ).eqNullSafe(True)
    return probes.select(
        "track_id",
        "point_no",
        "point_time",
        (col("leg_m").isNull() & all_not_null("before")).alias("ends_hole"),
        ((col("probe") == 0) & (col("leg_m").isNull() | is_segment_end)).alias(
            "is_end"
        ),
        *map(interpolate, ("odometer_m", *POSITION_COLUMNS)),
    )


def _find_junction_passes(probes: DataFrame, junctions: DataFrame) -> DataFrame:
    """Return the probes within a junction's radius, excluding junctions below the minimum turning ratio."""
    probes, junctions = (df.withColumn("place", place()) for df in (probes, junctions))
    matches = CircleIndex(junctions).match(
        probes, ["track_id", "odometer_m"], unordered=probes
    )
    centre = position_from_struct("circle")
    matched_probes = materialize(
        matches.select(
            *probes.drop("place", *POSITION_COLUMNS).columns,
            "circle.junction_id",
            "circle.n_turns",
            struct(*centre).alias("centre"),
            planar_distance_m(centre, POSITION_COLUMNS).alias("off_centre_m"),
        )
    )
    track_counts = matched_probes.groupBy("junction_id", "n_turns").agg(
        count_distinct("track_id").alias("n_tracks")
    )
    spurious_junctions = track_counts.where(
        col("n_turns") < _MIN_TURNING_RATIO * col("n_tracks")
    ).select("junction_id")
    return matched_probes.join(
        materialize(spurious_junctions), "junction_id", "left_anti"
    )


def _endpoints_to_nodes(endpoints: DataFrame) -> DataFrame:
    cell_cols = grid_cell_columns(_ENDPOINT_CELLS_PER_DEGREE).values()
    centre = (
        ((index + 0.5) / _ENDPOINT_CELLS_PER_DEGREE).alias(axis)
        for index, axis in zip(cell_cols, POSITION_COLUMNS)
    )
    node_cols = {
        "node_id": concat_ws("/", lit("end"), *cell_cols),
        "centre": struct(*centre),
        "off_centre_m": lit(0.0),
    }
    return endpoints.withColumns(node_cols).drop(*POSITION_COLUMNS)


def _build_passages(node_probes: DataFrame, points: DataFrame) -> DataFrame:
    """Build passages from the last probe at one node to the first probe at the next (the same node for a loop)."""
    # Add each track's first and last point as sentinel rows around its probes, so the passages cover the whole track.
    track_bounds = points.groupBy("track_id").agg(
        create_map(lit(-1), F.min("point_no"), lit(1), F.max("point_no"))
    )
    track_bounds = track_bounds.toDF("track_id", "by_side").select(
        "track_id", explode("by_side").alias("side", "point_no")
    )
    probes_with_bounds = node_probes.withColumn("side", lit(0)).unionByName(
        track_bounds, allowMissingColumns=True
    )

    metres = col("odometer_m") - col("start.odometer_m")
    seconds = seconds_between("start.point_time", "point_time")
    has_left_node = (col("start.node_id") != col("node_id")) | (
        metres > 2 * JUNCTION_RADIUS_M
    )
    is_arrival = col("arrives")
    arrivals = (
        Series.of(
            probes_with_bounds,
            ["track_id"],
            ["side", "odometer_m", "point_no", "node_id"],
        )
        .scan(
            start=previous_row(
                "node_id",
                "is_end",
                "point_time",
                "odometer_m",
                "centre",
                "off_centre_m",
            )
        )
        .with_columns(
            arrives=(has_left_node | col("start.is_end") & col("is_end")).eqNullSafe(
                True
            )
        )
        .narrow_to(is_arrival | (col("side") != 0))
        .scan(
            station_no=running_count(),
            earlier=previous_row("point_no"),
            later=next_row("point_no", "side"),
        )
    )
    street_id = array_join(sort_array(array("start.node_id", "node_id")), " ")
    return arrivals.rows.where(is_arrival | (col("station_no") == 2)).select(
        "track_id",
        (col("station_no") - 1).alias("passage_no"),
        when(is_arrival & ~col("ends_hole"), street_id).alias("street_id"),
        *(
            col(f"start.centre.{axis}").alias(f"from_{axis}")
            for axis in POSITION_COLUMNS
        ),
        *(col(f"centre.{axis}").alias(f"to_{axis}") for axis in POSITION_COLUMNS),
        col("earlier.point_no").alias("first_point_no"),
        when(col("later.side") == 1, col("later.point_no"))
        .otherwise(col("point_no"))
        .alias("last_point_no"),
        col("start.point_time").alias("entered_at"),
        when(seconds >= 0, seconds).alias("duration_s"),
        (metres + col("start.off_centre_m") + col("off_centre_m")).alias("ridden_m"),
    )


def build_street_network(passages: DataFrame) -> DataFrame:
    """Aggregate the output of `match_to_streets` into one row per street and direction of travel."""
    endpoint_cols = (
        f"{end}_{axis}" for end in ("from", "to") for axis in POSITION_COLUMNS
    )
    return (
        passages.where(all_not_null("street_id"))
        .groupBy("street_id", *endpoint_cols)
        .agg(
            count("*").alias("n_passages"),
            percentile_approx("ridden_m", 0.5).alias("length_m"),
            percentile_approx("duration_s", 0.5).alias("usual_s"),
        )
    )


@job
def street_map_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer junctions and streets from all tracks, and list the streets of each track in order."""
    return match_to_streets(read_table(spark, data_dir, "track_points"))


@job
def street_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map layer of inferred streets with their length, traffic volume and median travel time."""
    return build_street_network(
        match_to_streets(read_table(spark, data_dir, "track_points"))
    )
