"""Assign GPS fixes to rides per physical unit, even when several units share a device id.

Under a shared id, consecutive fixes usually come from different units. Each feasible step between two fixes is
therefore given a cost, which is low if the time gap is short and the step fits the speed and heading at both ends.
Steps are matched greedily by ascending cost, with at most one successor per fix. The search starts with a small
space-time window and widens for unmatched fixes until it covers all feasible steps. The result is equivalent to an
all-pairs comparison.
"""

import math
from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    create_map,
    explode,
    floor,
    hypot,
    lit,
    radians,
    sin,
    struct,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)

from roadbook.functions.geodesy import (
    COMPASS_POINTS,
    POSITION_COLUMNS,
    planar_distance_m,
    heading_deg,
    place,
    position_from_struct,
)
from roadbook.functions.places import has_gps_fix
from roadbook.functions.times import MINUTE, seconds_between
from roadbook.functions.values import (
    KMH_PER_MS,
    has_plausible_speed,
    all_not_null,
    with_columns_evaluated_once,
)
from roadbook.jobs import job
from roadbook.operators.components import connected_components
from roadbook.operators.lookup import lookup_join
from roadbook.operators.scans import held, aggregate_over_key, previous_row
from roadbook.operators.series import Series
from roadbook.operators.sizing import get_min_skew_threshold
from roadbook.plans.fleet.faults import find_shared_ids
from roadbook.sources.tables import read_table
from roadbook.workspace import materialize

MAX_RIDE_GAP = 10 * MINUTE
MAX_SPEED_KMH = 160.0

# Step cost is the dead-reckoning error in metres plus these penalties per second elapsed and per m/s of velocity change.
_COST_M_PER_SECOND = 3.0
_COST_M_PER_CHANGE = 10.0
# Maximum cost for each search pass. These only affect performance, because the last pass is exhaustive.
_COST_BOUNDS = (250.0, 600.0, math.inf)
# Upper bound on the ratio of a step's straight-line distance to its planar distance, even near the poles.
_MAP_TOLERANCE_FACTOR = 1.5


def assign_ride_ids(fixes: DataFrame, max_gap: timedelta = MAX_RIDE_GAP) -> DataFrame:
    """Deduplicate fixes and add an ``is_shared`` device id flag and ``ride_id``, the id of the ride's first fix.

    ``ride_id`` is null if the id, device id or event time is missing. Under a shared device id, it is also null if the
    position is missing, and a position outlier forms its own ride. Apart from duplicates, only all-null rows are dropped.
    """
    shared_ids = find_shared_ids(fixes).select(
        "device_id", lit(True).alias("is_shared")
    )
    columns = "id", "device_id", "event_time", *POSITION_COLUMNS
    distinct_fixes = (
        fixes.dropna(how="all").distinct().select(*columns, "speed", "direction")
    )
    flagged = materialize(
        lookup_join(distinct_fixes, shared_ids, ["device_id"], "left", ["id"]).fillna(
            {"is_shared": False}
        )
    )

    is_shared = col("is_shared")
    is_valid = (
        all_not_null("id", "device_id", "event_time") & (has_gps_fix() | ~is_shared)
    ).eqNullSafe(True)
    unshared_id_rides = _sessionize_by_gap(
        flagged.where(is_valid & ~is_shared), max_gap
    )
    shared_id_rides = _sessionize_by_matched_steps(
        flagged.where(is_valid & is_shared), max_gap
    )
    rides = unshared_id_rides.unionByName(shared_id_rides).unionByName(
        flagged.where(~is_valid), allowMissingColumns=True
    )
    return rides.select(*columns, "is_shared", "ride_id")


def _sessionize_by_gap(fixes: DataFrame, max_gap: timedelta) -> DataFrame:
    ride_continues = (
        seconds_between("before.event_time", "event_time") <= max_gap.total_seconds()
    )
    series = Series.of(fixes, ["device_id"], ["event_time", "id"]).scan(
        before=previous_row("event_time")
    )
    return series.scan(
        ride_id=held(when(~ride_continues.eqNullSafe(True), col("id")))
    ).rows.drop("before")


def _sessionize_by_matched_steps(fixes: DataFrame, max_gap: timedelta) -> DataFrame:
    chains = connected_components(_select_lowest_cost_steps(fixes, max_gap)).toDF(
        "id", "chain"
    )
    with_chain = materialize(
        fixes.join(chains, "id", "left").withColumn("chain", coalesce("chain", "id"))
    )
    rides = Series.of(with_chain, ["chain"], ["id"]).scan(
        first=aggregate_over_key(F.min, struct("event_time", "id"))
    )
    return rides.rows.select(*fixes.columns, col("first.id").alias("ride_id"))


def _select_lowest_cost_steps(fixes: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return the matched steps from fix ``a`` to fix ``b``. Each pass finalises all matches up to its cost bound."""
    bearings = create_map(
        *(
            lit(item)
            for i, name in enumerate(COMPASS_POINTS)
            for item in (name, i * math.pi / 4)
        )
    )
    bearing = try_element_at(bearings, col("direction"))
    speed = when(has_plausible_speed(), col("speed") / KMH_PER_MS)
    velocity = (speed * sin(bearing)).alias("east"), (speed * cos(bearing)).alias(
        "north"
    )
    with_velocity = materialize(
        fixes.select("id", "device_id", "event_time", place().alias("place"), *velocity)
    )

    matched = with_velocity.select(col("id").alias("a"), col("id").alias("b")).limit(0)
    for max_cost in _COST_BOUNDS:
        starts, ends = (
            with_velocity.join(matched.select(col(side).alias("id")), "id", "left_anti")
            for side in "ab"
        )
        matched = materialize(
            matched.union(
                _match_greedily(_find_candidate_steps(starts, ends, max_gap, max_cost))
            )
        )
    return matched


def _find_candidate_steps(
    starts: DataFrame, ends: DataFrame, max_gap: timedelta, max_cost: float
) -> DataFrame:
    """Return all feasible steps from start fix ``a`` to end fix ``b`` with a ``cost`` of at most ``max_cost``."""
    max_seconds = min(max_gap.total_seconds(), max_cost / _COST_M_PER_SECOND)
    start_pos = position_from_struct("a.place")
    end_pos = position_from_struct("b.place")
    seconds = seconds_between("a.event_time", "b.event_time")
    metres = planar_distance_m(start_pos, end_pos)
    pairs = _join_reachable_buckets(starts, ends, max(max_seconds, 1.0))
    feasible = pairs.where(
        (seconds <= max_seconds) & (metres * KMH_PER_MS < MAX_SPEED_KMH * seconds)
    )
    with_cost = with_columns_evaluated_once(
        feasible,
        {
            "cost": _compute_step_cost(
                seconds, metres, radians(heading_deg(start_pos, end_pos))
            )
        },
    )
    return (
        with_cost.where(col("cost") <= max_cost)
        .select("a.id", "b.id", "cost")
        .toDF("a", "b", "cost")
    )


def _join_reachable_buckets(
    starts: DataFrame, ends: DataFrame, max_seconds: float
) -> DataFrame:
    """Join each start fix ``a`` to every end fix ``b`` in the space-time buckets reachable within ``max_seconds``."""
    max_metres = _MAP_TOLERANCE_FACTOR * max_seconds * MAX_SPEED_KMH / KMH_PER_MS
    bucket_coords = {axis: col(f"place.{axis}") / (2 * max_metres) for axis in "xyz"}
    lower_buckets = {axis: floor(value - 0.5) for axis, value in bucket_coords.items()}
    bucket_coords["slot"] = lower_buckets["slot"] = floor(
        unix_micros("event_time") / (max_seconds * 1e6)
    )

    bucket_key = xxhash64("device_id", *map(floor, bucket_coords.values()))
    targets = ends.select(bucket_key.alias("bucket"), struct(*ends.columns).alias("b"))
    probes = starts.withColumn("a", struct(*starts.columns))
    for axis, lower_bucket in lower_buckets.items():
        probes = probes.withColumn(axis, explode(array(lower_bucket, lower_bucket + 1)))
    probes = probes.select(xxhash64("device_id", *bucket_coords).alias("bucket"), "a")
    return lookup_join(probes, targets, ["bucket"], spread_by=["a.id"]).where(
        col("a.device_id") == col("b.device_id")
    )


def _compute_step_cost(seconds: Column, metres: Column, bearing: Column) -> Column:
    """Return the dead-reckoning error plus penalties for elapsed time and velocity change.

    A fix with no speed or heading uses the other fix's velocity. If neither has one, the full distance counts as error.
    """
    position_errors, velocity_deltas = [], []
    for axis, unit_component in (("east", sin(bearing)), ("north", cos(bearing))):
        v_start, v_end = (
            coalesce(f"{side}.{axis}", f"{fallback}.{axis}", lit(0.0))
            for side, fallback in ("ab", "ba")
        )
        position_errors.append(
            metres * unit_component - seconds * (v_start + v_end) / 2
        )
        velocity_deltas.append(v_end - v_start)
    return (
        hypot(*position_errors)
        + _COST_M_PER_SECOND * seconds
        + _COST_M_PER_CHANGE * hypot(*velocity_deltas)
    )


def _match_greedily(steps: DataFrame) -> DataFrame:
    """Select steps by ascending cost until no step has both endpoints unmatched.

    A step that is the cheapest for both its endpoints is always selected, so these are matched in bulk until the rest
    fit in one task. Ties are broken by hash, because id order would match only one fix per iteration in a tied cluster.
    """
    steps = materialize(
        steps.select(
            "a", "b", struct("cost", xxhash64("a", "b"), "a", "b").alias("rank")
        )
    )
    matched = steps.select("a", "b").limit(0)
    while steps.count() > get_min_skew_threshold(steps.sparkSession):
        best_by_start, best_by_end = (
            steps.groupBy(side).agg(F.min("rank").alias("best")) for side in "ab"
        )
        mutual_best = materialize(
            best_by_start.select("a", "best.b").intersect(
                best_by_end.select("best.a", "b")
            )
        )
        steps = materialize(
            steps.join(mutual_best, "a", "left_anti").join(
                mutual_best, "b", "left_anti"
            )
        )
        matched = matched.union(mutual_best)
    sorted_steps = steps.coalesce(1).sortWithinPartitions("rank").select("a", "b")
    return matched.union(
        sorted_steps.mapInArrow(_match_sorted_batches, sorted_steps.schema)
    )


def _match_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matched_starts, matched_ends = set(), set()
    for batch in batches:
        mask = []
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            mask.append(a not in matched_starts and b not in matched_ends)
            if mask[-1]:
                matched_starts.add(a)
                matched_ends.add(b)
        yield batch.filter(pa.array(mask, pa.bool_()))


@job
def shared_id_untangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each GPS fix to a ride, separating units that share a device id."""
    return assign_ride_ids(read_table(spark, data_dir, "gps_data"))
