"""Find devices that rode together, as connected components of a graph whose edges are repeated encounters."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, split, struct

from roadbook.functions.geodesy import POSITION_COLUMNS, place
from roadbook.functions.places import has_gps_fix
from roadbook.functions.times import SECOND, utc_date
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.components import connected_components
from roadbook.operators.dedupe import deduplicate_records
from roadbook.operators.lookup import lookup_join
from roadbook.operators.proximity import Proximity
from roadbook.operators.scans import aggregate_over_key
from roadbook.operators.series import Series
from roadbook.sources.tables import read_table
from roadbook.workspace import materialize

ENCOUNTER_PROXIMITY = Proximity(radius_m=150.0, interval=20 * SECOND)


def find_riding_groups(
    fixes: DataFrame,
    proximity: Proximity = ENCOUNTER_PROXIMITY,
    min_encounters: int = 3,
) -> DataFrame:
    """Return each grouped device per date, with the group's size and its lowest device ID as ``group_id``.

    In a dense area such as a rally, the number of pairs is quadratic. If there are such hotspots, riders are first
    merged into initial groups using cheap, guaranteed edges. Fixes are then only compared across those groups, and
    only if both riders have enough fixes near others to form an edge. No edge that changes a group is missed.
    """
    # A rider is a (date, device) pair, so the groups for all dates are computed together.
    rider = concat_ws(" ", utc_date("event_time"), "device_id").alias("rider")
    valid_fixes = fixes.where(all_not_null("device_id", "event_time") & has_gps_fix())
    fixes = materialize(
        deduplicate_records(valid_fixes, rider, "event_time", *POSITION_COLUMNS)
        .withColumn("place", place())
        .drop(*POSITION_COLUMNS)
    )

    if proximity.crowds(fixes, "rider") is None:
        encounters = proximity.pairs(fixes, fixes, "rider", crowds=None)
        edges = _build_edges(
            encounters.where(col("rider") < col("other.rider")), min_encounters
        )
    else:
        fixes = materialize(proximity.accompanied(fixes, "rider"))
        initial_groups = connected_components(
            _find_guaranteed_edges(fixes, proximity, min_encounters)
        )
        riders = fixes.groupBy("rider").agg(F.count("*").alias("n_fixes"))
        riders = riders.join(initial_groups.toDF("rider", "party"), "rider", "left")
        riders = riders.withColumn("party", coalesce("party", "rider"))
        fixes = materialize(lookup_join(fixes, riders, ["rider"], spread_by=["id"]))
        encounters = _find_cross_group_encounters(fixes, proximity, min_encounters)
        edges = _build_edges(encounters, min_encounters).union(initial_groups)

    members = Series.of(connected_components(edges), ["component"], ["node"])
    groups = members.scan(
        leader=aggregate_over_key(F.min, "node"),
        group_size=aggregate_over_key(F.sum, lit(1)),
    ).rows
    return groups.select(
        split("node", " ", 2)[0].cast("date").alias("ride_date"),
        split("node", " ", 2)[1].alias("device_id"),
        split("leader", " ", 2)[1].alias("group_id"),
        "group_size",
    )


def _find_cross_group_encounters(
    fixes: DataFrame, proximity: Proximity, min_encounters: int
) -> DataFrame:
    """Return each encounter between initial groups once, skipping rider pairs that cannot reach ``min_encounters``.

    Two riders cannot have more encounters than the product of their ``n_fixes``.
    """
    n_fixes = col("n_fixes")
    fix_threshold = math.isqrt(min_encounters - 1) + 1
    filter_pairs = [
        (n_fixes == count, n_fixes * count >= min_encounters)
        for count in range(1, fix_threshold)
    ] + [(n_fixes >= fix_threshold,) * 2]
    join_sides = (
        (fixes.where(left_filter), fixes.where(right_filter))
        for left_filter, right_filter in filter_pairs
    )
    pairs = (
        proximity.pairs(left, right, "party", proximity.crowds(right, "party"))
        for left, right in join_sides
    )
    return reduce(DataFrame.union, pairs).where(
        struct(n_fixes, "rider") < struct("other.n_fixes", "other.rider")
    )


def _build_edges(encounters: DataFrame, min_encounters: int) -> DataFrame:
    same_date = utc_date("event_time") == utc_date("other.event_time")
    return (
        encounters.where(same_date)
        .groupBy(col("rider").alias("a"), col("other.rider").alias("b"))
        .count()
        .where(col("count") >= min_encounters)
        .drop("count")
    )


def _find_guaranteed_edges(
    fixes: DataFrame, proximity: Proximity, min_encounters: int
) -> DataFrame:
    """Find a subset of the edges in linear time.

    Within each space-time cell, every rider is paired with the rider that has the most fixes there.
    """
    cell_groups = fixes.groupBy(
        proximity.huddle().alias("huddle"),
        utc_date("event_time").alias("date"),
        "rider",
    )
    members = Series.of(materialize(cell_groups.count()), ["huddle", "date"], ["rider"])
    return (
        members.scan(host=aggregate_over_key(F.max, struct("count", "rider")))
        .rows.groupBy(col("host.rider").alias("a"), col("rider").alias("b"))
        .agg(F.sum(col("host.count") * col("count")).alias("count"))
        .where((col("a") != col("b")) & (col("count") >= min_encounters))
        .drop("count")
    )


@job
def riding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily riding groups: devices that came within 150 m and 20 s of another at least three times."""
    return find_riding_groups(read_table(spark, data_dir, "gps_data"))
