"""Douglas-Peucker track simplification, using an equirectangular projection based on each track's first point."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    explode,
    greatest,
    inline,
    least,
    lit,
    radians,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from roadbook.functions.geodesy import METRES_PER_DEGREE
from roadbook.functions.values import floor_div
from roadbook.operators.groups import map_groups
from roadbook.operators.scans import aggregate_over_key, running_count
from roadbook.operators.series import Series
from roadbook.operators.sizing import (
    can_broadcast_row_count,
    get_min_skew_threshold,
    get_max_rows_per_task,
)
from roadbook.sinks.tables import materialize_table
from roadbook.workspace import materialize, new_run_path

_POINT_COLUMNS = ["track_id", "point_no", "latitude", "longitude"]
# A span is the part of a track between two retained points, ``first`` and ``last``, inclusive.
_SPAN_COLUMNS = ["track_id", "first", "last"]
# Splitting a span takes several Spark jobs, so it is only worthwhile above this multiple of the minimum skew threshold.
_SMALL_KEYS_PER_SPAN = 5


def simplify(points: DataFrame, tolerance_m: float) -> DataFrame:
    """Simplify each track and return the retained points' ``track_id``, ``point_no``, ``latitude`` and ``longitude``."""

    def simplify_batch(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        return table.select(_POINT_COLUMNS).filter(
            _douglas_peucker_mask(
                table["x"].to_numpy(), table["y"].to_numpy(), bounds, tolerance_m
            )
        )

    tracks = (
        Series.of(points.select(*_POINT_COLUMNS), ["track_id"], ["point_no"])
        .scan(
            origin=aggregate_over_key(F.min, struct("point_no", "latitude")),
            place_no=running_count(),
        )
        .with_columns(
            x=METRES_PER_DEGREE * col("longitude") * cos(radians("origin.latitude")),
            y=METRES_PER_DEGREE * col("latitude"),
        )
    )
    if not tracks.is_sliced:
        return tracks.select(*_POINT_COLUMNS, "x", "y").map_parts(
            simplify_batch, _POINT_COLUMNS
        )

    spans = _split_long_tracks(
        tracks.cut_keys().rows.select(*_POINT_COLUMNS, "place_no", "x", "y"),
        tolerance_m,
    )
    spans = spans.select(
        *_POINT_COLUMNS, "x", "y", col("first.place_no").alias("span_no")
    )
    # Adjacent spans both return their shared endpoint, so deduplicate the result.
    simplified_spans = map_groups(
        spans, ["track_id", "span_no"], ["point_no"], simplify_batch, _POINT_COLUMNS
    ).distinct()
    return (
        tracks.whole_keys()
        .select(*_POINT_COLUMNS, "x", "y")
        .map_parts(simplify_batch, _POINT_COLUMNS)
        .unionByName(simplified_spans)
    )


def _douglas_peucker_mask(
    x: np.ndarray, y: np.ndarray, bounds: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Return a boolean mask of the points to keep. Each recursion level is vectorised across the spans of all groups."""
    keep = np.zeros(len(x), dtype=bool)
    first, last = bounds[:-1], bounds[1:] - 1
    keep[first] = keep[last] = True
    while (has_interior := last - first > 1).any():
        first, last = first[has_interior], last[has_interior]
        sizes = last - first - 1
        offsets = np.cumsum(sizes) - sizes
        interior = np.repeat(first + 1 - offsets, sizes) + np.arange(sizes.sum())

        segment_dx, segment_dy = (
            np.repeat(axis[last] - axis[first], sizes) for axis in (x, y)
        )
        point_dx, point_dy = (
            axis[interior] - np.repeat(axis[first], sizes) for axis in (x, y)
        )
        length_sq = segment_dx**2 + segment_dy**2
        fraction = np.clip(
            (point_dx * segment_dx + point_dy * segment_dy)
            / np.where(length_sq > 0, length_sq, 1),
            0,
            1,
        )
        distance = np.sqrt(
            (point_dx - fraction * segment_dx) ** 2
            + (point_dy - fraction * segment_dy) ** 2
        )

        max_distance = np.maximum.reduceat(distance, offsets)
        farthest = np.minimum.reduceat(
            np.where(distance == np.repeat(max_distance, sizes), interior, len(x)),
            offsets,
        )
        should_split = max_distance > tolerance_m
        keep[farthest[should_split]] = True
        first, last = np.append(first[should_split], farthest[should_split]), np.append(
            farthest[should_split], last[should_split]
        )
    return keep


def _split_long_tracks(points: DataFrame, tolerance_m: float) -> DataFrame:
    """Run the top recursion levels as aggregations until every span fits in a task, and return the points with their spans.

    The points are materialized once; each level only replaces the small table of spans that are still too long.
    """
    spark = points.sparkSession
    points = materialize_table(points, new_run_path(spark, "long-tracks"))
    n_points = points.count()
    max_span_points = max(
        get_max_rows_per_task(spark, n_points),
        _SMALL_KEYS_PER_SPAN * get_min_skew_threshold(spark),
    )
    vertex = struct("place_no", "x", "y")
    is_long = col("last.place_no") - col("first.place_no") > max_span_points

    def build_span(first: str, last: str) -> Column:
        return struct(col(first).alias("first"), col(last).alias("last"))

    split_spans = array(
        build_span("first", "farthest.corner"), build_span("farthest.corner", "last")
    )
    endpoint_spans = array(build_span("first", "first"), build_span("last", "last"))
    candidate = struct(
        _distance_to_segment_m().alias("distance"),
        -col("place_no"),
        vertex.alias("corner"),
    )

    spans = points.groupBy("track_id").agg(
        F.min(vertex).alias("first"), F.max(vertex).alias("last")
    )
    short_spans = []
    while True:
        spans = materialize(spans)
        short_spans.append(spans.where(~is_long))
        n_long = spans.where(is_long).count()
        if n_long == 0:
            spans = reduce(DataFrame.unionByName, short_spans)
            return _join_points_to_spans(
                points, spans, spans.count(), n_points, max_span_points
            )
        spans = (
            _join_points_to_spans(
                points, spans.where(is_long), n_long, n_points, max_span_points
            )
            .groupBy(*_SPAN_COLUMNS)
            .agg(F.max(candidate).alias("farthest"))
            .select(
                "track_id",
                inline(
                    when(col("farthest.distance") > tolerance_m, split_spans).otherwise(
                        endpoint_spans
                    )
                ),
            )
        )


def _join_points_to_spans(
    points: DataFrame, spans: DataFrame, n_spans: int, n_points: int, block_size: int
) -> DataFrame:
    """Join each span to its points, rewriting the range join as an equi-join on blocks of consecutive points."""
    first_block, last_block = (
        floor_div(f"{end}.place_no", block_size) for end in ("first", "last")
    )
    blocks = spans.withColumn("block", explode(sequence(first_block, last_block)))
    can_broadcast = can_broadcast_row_count(
        points.sparkSession, 2 * n_spans + n_points // block_size
    )
    return (
        points.withColumn("block", floor_div("place_no", block_size))
        .join(
            blocks.hint("broadcast" if can_broadcast else "merge"),
            ["track_id", "block"],
        )
        .where(col("place_no").between(col("first.place_no"), col("last.place_no")))
    )


def _distance_to_segment_m() -> Column:
    """Return the distance in metres from a point to the segment between ``first`` and ``last``."""
    segment_dx = col("last.x") - col("first.x")
    segment_dy = col("last.y") - col("first.y")
    point_dx = col("x") - col("first.x")
    point_dy = col("y") - col("first.y")
    projected = try_divide(
        point_dx * segment_dx + point_dy * segment_dy,
        segment_dx * segment_dx + segment_dy * segment_dy,
    )
    fraction = least(greatest(projected, lit(0.0)), lit(1.0))
    return sqrt(
        (point_dx - fraction * segment_dx) ** 2
        + (point_dy - fraction * segment_dy) ** 2
    )
