"""Distance joins implemented as equi-joins on a grid.

Grid cells are cubes in Earth-centred coordinates, so the poles and the antimeridian need no special handling. A
chord is never longer than its geodesic, so the cells within a point's search radius contain all possible matches.
Input rows must have their position in a ``place`` column, built by `roadbook.functions.geodesy.place`.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from roadbook.functions.geodesy import (
    EQUATOR_RADIUS_M,
    MEAN_DIAMETER_M,
    is_within_radius,
    place_distance_m,
)
from roadbook.functions.times import micros, micros_between
from roadbook.functions.values import all_not_null
from roadbook.operators.box_tree import BoundingBoxTree
from roadbook.operators.crowds import (
    repartition_by_salt,
    find_hot_buckets,
    with_salt,
    salted_join,
    hash_salt,
    salts_from,
)
from roadbook.operators.groups import group_bounds
from roadbook.operators.lookup import lookup_join
from roadbook.operators.sizing import can_broadcast_row_count

# Covers the floating-point error of Earth-centred coordinates.
_TOLERANCE_M = 0.001
# Bucket edge length in radii: wider buckets mean less row replication but more candidate pairs.
_BUCKET_WIDTH = 4
_MIN_CUBE_EDGE_M = 2000.0
_CUBE_GROWTH_FACTOR = 8
_DISTANCES_PER_BATCH = 2**22
_SALTED_KEY = ("bucket", "lane")


def _grid_coordinates(edge_m: Column | float) -> list[Column]:
    """Return the ``place`` coordinates in units of the cell edge length."""
    return [col(f"place.{axis}") / edge_m for axis in "xyz"]


def _bucket_id(axes: Sequence[Column], *extra_keys: Column) -> Column:
    """Return the id of the grid cell that contains a point."""
    return xxhash64(*map(floor, axes), *extra_keys)


def _explode_nearby_buckets(
    df: DataFrame, axes: Sequence[Column], radius: Column, *extra_keys: Column
) -> DataFrame:
    """Replicate each row for every grid cell within ``radius`` on each axis, with the cell id in ``bucket``."""
    axis_cols = [f"_axis{i}" for i in range(len(axes))]
    for name, axis in zip(axis_cols, axes):
        df = df.withColumn(
            name, explode_outer(sequence(floor(axis - radius), floor(axis + radius)))
        )
    return df.withColumn("bucket", xxhash64(*axis_cols, *extra_keys)).drop(*axis_cols)


def _pack_as_other(df: DataFrame) -> DataFrame:
    return df.select("bucket", struct(*df.drop("bucket").columns).alias("other"))


def _salt_columns(party: str) -> tuple[Column, Column]:
    """Return the salt for an ``other`` row and the lowest salt that a probe row must be replicated to."""
    probe_party = col(party)
    other_party = col(f"other.{party}")
    main_party = col("main_party")
    salt = when(other_party == main_party, -1 - hash_salt("other")).otherwise(
        hash_salt(f"other.{party}")
    )
    return salt, when(probe_party != main_party, -col("n_lanes")).otherwise(0)


def _deduplicate_encounters(pairs: DataFrame, identity: str, party: str) -> DataFrame:
    by_party = pairs.groupBy(identity, col(f"other.{party}").alias("party"))
    min_distances = by_party.agg(F.min("distance_m").alias("distance_m"))
    return min_distances.withColumns({"lane": lit(0), "n": lit(1).cast("bigint")})


def _to_coordinate_matrix(
    table: pa.Table | pa.RecordBatch, party: str, party_ids: pa.Array
) -> np.ndarray:
    party_indices = pc.index_in(table[party], party_ids).fill_null(-1)
    return np.column_stack(
        [
            column.to_numpy()
            for column in (
                table["x"],
                table["y"],
                table["z"],
                table["at"],
                party_indices,
            )
        ]
    )


@dataclass(frozen=True)
class Proximity:
    """Matches rows within a distance and time threshold, using their ``place`` and ``event_time``."""

    radius_m: float
    interval: timedelta

    def crowds(self, other_df: DataFrame, party: str) -> DataFrame | None:
        """Return the hot buckets (those in range of very many rows), or None if there are none."""
        return find_hot_buckets(
            self._in_reached_buckets(other_df), other_df.drop("place").columns, party
        )

    def huddle(self) -> Column:
        """Return the id of a grid cell small enough that any two of its rows are within both thresholds."""
        return _bucket_id(self._axes(0.99 / math.sqrt(3), 0.99))

    def accompanied(self, df: DataFrame, party: str) -> DataFrame:
        """Prefilter to rows whose bucket is in range of another ``party``. No other row can be part of a pair."""
        buckets = (
            self._in_reached_buckets(df)
            .groupBy("bucket")
            .agg((F.min(party) < F.max(party)).alias("is_shared"))
        )
        shared_buckets = buckets.where("is_shared").select("bucket")
        return lookup_join(
            self._in_own_bucket(df),
            shared_buckets,
            ["bucket"],
            "semi",
            [party, "event_time"],
        ).drop("bucket")

    def pairs(
        self, df: DataFrame, other_df: DataFrame, party: str, crowds: DataFrame | None
    ) -> DataFrame:
        """Join each row to every nearby row of another ``party``, adding an ``other`` struct and ``distance_m``.

        ``crowds`` lists the hot buckets of ``other_df``, which are salted by party. A hot bucket's dominant party
        gets dedicated negative salts, which probe rows from that party skip.
        """
        if crowds is None:
            probes = self._in_reached_buckets(df)
            targets = self._in_own_bucket(other_df)
        else:
            probes = self._in_own_bucket(df)
            targets = self._in_reached_buckets(other_df)
        return self._near(
            salted_join(_pack_as_other(targets), probes, crowds, *_salt_columns(party)),
            party,
        )

    def company(
        self, df: DataFrame, other_df: DataFrame, identity: str, party: str
    ) -> DataFrame:
        """Return the nearby party count ``n_parties``, ``nearest_party`` and its ``distance_m`` per ``identity``.

        Ties are broken by the smallest party id. Pairs are only enumerated outside hot buckets. In a hot bucket,
        each salt's target rows are indexed in a `BoundingBoxTree`, and only the dominant party spans multiple salts.
        """
        hot_buckets = self.crowds(other_df, party)
        if hot_buckets is None:
            encounters = _deduplicate_encounters(
                self.pairs(df, other_df, party, None), identity, party
            )
        else:
            probes = self._in_own_bucket(df)
            targets = _pack_as_other(self._in_reached_buckets(other_df))
            left, right = (
                side.join(hot_buckets, "bucket", "left_anti")
                for side in (probes, targets)
            )
            encounters = _deduplicate_encounters(
                self._near(left.join(right, "bucket"), party), identity, party
            )

            salt, min_salt = _salt_columns(party)
            hot_targets = with_salt(targets, hot_buckets, salt, "inner").select(
                *_SALTED_KEY, "other.*", lit(False).alias("is_probe")
            )
            hot_probes = with_salt(
                probes, hot_buckets, salts_from(min_salt), "inner"
            ).withColumn("is_probe", lit(True))
            salted_df = hot_targets.unionByName(
                hot_probes, allowMissingColumns=True
            ).withColumn("at", unix_micros("event_time"))
            salted_df = repartition_by_salt(
                salted_df.select(
                    *_SALTED_KEY,
                    "is_probe",
                    identity,
                    party,
                    "place.x",
                    "place.y",
                    "place.z",
                    "at",
                )
            )
            search = partial(self._search_lanes, identity=identity, party=party)
            encounters = encounters.union(
                salted_df.sortWithinPartitions(*_SALTED_KEY, "is_probe").mapInArrow(
                    search, encounters.schema.toNullable()
                )
            )

        nearest = F.min(when(all_not_null("party"), struct("distance_m", "party")))
        n_others, n_main = (
            when(condition, col("n")).otherwise(0)
            for condition in (col("lane") >= 0, col("lane") < 0)
        )
        return (
            encounters.unionByName(df.select(identity), allowMissingColumns=True)
            .groupBy(identity)
            .agg(
                (F.sum(n_others) + F.max(n_main)).alias("n_parties"),
                nearest["party"].alias("nearest_party"),
                nearest["distance_m"].alias("distance_m"),
            )
        )

    def _near(self, candidates: DataFrame, party: str) -> DataFrame:
        is_within_interval = F.abs(
            micros_between("event_time", "other.event_time")
        ) <= micros(self.interval)
        return (
            candidates.where(is_within_interval & (col(party) != col(f"other.{party}")))
            .withColumn(
                "distance_m", place_distance_m("place", "other.place", self.radius_m)
            )
            .where(col("distance_m") <= self.radius_m)
        )

    def _search_lanes(
        self, batches: Iterator[pa.RecordBatch], identity: str, party: str
    ) -> Iterator[pa.RecordBatch]:
        """Index each salted key's targets in memory, then stream its probes against them. Targets must come first."""
        max_chord_m = MEAN_DIAMETER_M * math.asinh(self.radius_m / MEAN_DIAMETER_M)
        chunks = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(group_bounds(batch, [*_SALTED_KEY, "is_probe"]))
        )
        tree_key = None
        for (*salted_key, is_probe), group in groupby(
            chunks, lambda chunk: [chunk[key][0] for key in (*_SALTED_KEY, "is_probe")]
        ):
            if not is_probe.as_py():
                targets = pa.Table.from_batches(list(group))
                party_ids = pc.unique(targets[party]).sort()
                tree = BoundingBoxTree(_to_coordinate_matrix(targets, party, party_ids))
                tree_key = salted_key
            elif salted_key == tree_key:
                batch_size = max(_DISTANCES_PER_BATCH // tree.n_parties, 1)
                for probes in (
                    chunk[offset : offset + batch_size]
                    for chunk in group
                    for offset in range(0, len(chunk), batch_size)
                ):
                    chords = tree.distances(
                        _to_coordinate_matrix(probes, party, party_ids),
                        max_chord_m,
                        micros(self.interval),
                    )
                    n_matches = (chords < np.inf).sum(1)
                    distances_m = MEAN_DIAMETER_M * np.sinh(
                        chords.min(1) / MEAN_DIAMETER_M
                    )
                    results = {
                        "party": party_ids.take(chords.argmin(1)),
                        "distance_m": distances_m,
                        "lane": probes["lane"],
                    }
                    yield pa.record_batch(
                        {identity: probes[identity], **results, "n": n_matches}
                    ).filter(n_matches > 0)

    def _in_own_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", _bucket_id(self._axes(_BUCKET_WIDTH, _BUCKET_WIDTH))
        )

    def _in_reached_buckets(self, df: DataFrame) -> DataFrame:
        return _explode_nearby_buckets(
            df,
            self._axes(_BUCKET_WIDTH, _BUCKET_WIDTH),
            lit((1 + _TOLERANCE_M) / _BUCKET_WIDTH),
        )

    def _axes(self, n_radii: float, n_intervals: float) -> list[Column]:
        """Return space and time coordinates in units of ``n_radii`` radii and ``n_intervals`` intervals."""
        return [
            *_grid_coordinates(n_radii * self.radius_m),
            unix_micros("event_time") / (n_intervals * micros(self.interval)),
        ]


class CircleIndex:
    """A multi-resolution grid index for circles of any size, given as rows with a ``place`` and a ``radius_m``.

    Each circle is indexed at a resolution that suits its radius, so it covers at most 216 cells, and a point is
    looked up once per resolution in use. Index entries are counted and broadcast only if there are few enough.
    """

    def __init__(self, circles: DataFrame) -> None:
        capped_radius_m = least("radius_m", lit(2 * EQUATOR_RADIUS_M))
        level = greatest(
            ceil(
                log(
                    float(_CUBE_GROWTH_FACTOR), capped_radius_m / (2 * _MIN_CUBE_EDGE_M)
                )
            ),
            lit(0),
        )
        edge_m = col("cube_m")
        sized_circles = circles.withColumn(
            "cube_m", _MIN_CUBE_EDGE_M * F.pow(lit(_CUBE_GROWTH_FACTOR), level)
        )
        entries = _explode_nearby_buckets(
            sized_circles,
            _grid_coordinates(edge_m),
            (capped_radius_m + _TOLERANCE_M) / edge_m,
            edge_m,
        )
        # Safe to collect: there are at most five grids.
        grids = (
            entries.groupBy("cube_m")
            .agg(count("*").alias("n"), F.max("radius_m").alias("radius"))
            .collect()
        )

        self._cube_sizes = [grid.cube_m for grid in grids] or [_MIN_CUBE_EDGE_M]
        self._greatest_radius_m = max((grid.radius for grid in grids), default=0.0)
        self._is_small = can_broadcast_row_count(
            circles.sparkSession, sum(grid.n for grid in grids)
        )
        self._entries = entries.select(
            "bucket", struct(*circles.columns).alias("circle")
        )

    def contains(self, place_col: str) -> Column:
        """Return whether the position in ``place_col`` lies within the row's ``circle``."""
        return is_within_radius(
            "circle.place", place_col, col("circle.radius_m"), self._greatest_radius_m
        )

    def match(
        self, points: DataFrame, identity: Sequence[str], unordered: DataFrame
    ) -> DataFrame:
        """Return one row for each point and ``circle`` that contains it.

        ``unordered`` holds the same points in a form that is cheap to sample.
        """
        probes = self._probes(points)
        if self._is_small:
            candidates = probes.join(broadcast(self._entries), "bucket")
        else:
            hot_buckets = find_hot_buckets(self._probes(unordered), identity)
            candidates = salted_join(
                probes,
                self._entries.hint("merge"),
                hot_buckets,
                hash_salt(*identity),
                lit(0),
            )
        return candidates.where(self.contains("place")).select(
            *points.columns, "circle"
        )

    def _probes(self, points: DataFrame) -> DataFrame:
        buckets = (
            _bucket_id(_grid_coordinates(size), lit(size)) for size in self._cube_sizes
        )
        return points.withColumn("bucket", explode(array(*buckets)))
