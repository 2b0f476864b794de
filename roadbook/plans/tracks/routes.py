"""Similarity search for rides that followed nearly the same route.

A route is the set of grid cells that a track visited, and similarity is the Jaccard index. Comparing all rides
in a town would be quadratic, and so would MinHash buckets on a popular route. Instead this uses an LSH forest
(Bawa, Condie and Ganesan, 2005): each tree sorts the tracks by a sequence of their MinHashes, which puts a
track next to the one with the longest common prefix. Those candidate pairs are then compared exactly. The
search is approximate, but the reported similarity is exact.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from roadbook.functions.places import grid_cell_columns, on_globe
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.lookup import lookup_join
from roadbook.operators.scans import previous_row
from roadbook.operators.series import Series
from roadbook.sources.tables import read_table
from roadbook.workspace import materialize

CELLS_PER_DEGREE = 500
# Signature offsets of a tree's MinHashes, relative to its first. All pairwise differences are distinct, so
# two trees share at most one hash.
_TREE_OFFSETS = (0, 1, 4, 10, 18, 23, 25)


def match_routes(
    points: DataFrame,
    min_similarity: float = 0.7,
    min_cells: int = 5,
    n_trees: int = 64,
) -> DataFrame:
    """Return the best match found for each track, with its exact ``similarity``. Unmatched tracks are omitted."""
    cells = points.where(on_globe()).withColumns(grid_cell_columns(CELLS_PER_DEGREE))
    cells = materialize(cells.select("track_id", "cell_lat", "cell_lon").distinct())
    pairs = _find_lsh_candidate_pairs(cells, min_cells, n_trees)
    size_filter = (
        least("n_cells", "other_n_cells") / greatest("n_cells", "other_n_cells")
        >= min_similarity
    )
    similar_pairs = _with_similarity(pairs.where(size_filter), cells).where(
        col("similarity") >= min_similarity
    )

    symmetric_pairs = array(
        struct("track_id", col("other_id").alias("match_track_id")),
        struct(
            col("other_id").alias("track_id"), col("track_id").alias("match_track_id")
        ),
    )
    return (
        similar_pairs.select(inline(symmetric_pairs), "similarity")
        .groupBy("track_id")
        .agg(F.max(struct("similarity", "match_track_id")).alias("best"))
        .select("track_id", "best.match_track_id", "best.similarity")
    )


def _find_lsh_candidate_pairs(
    cells: DataFrame, min_cells: int, n_trees: int
) -> DataFrame:
    """Return the distinct pairs of tracks that are adjacent in any LSH tree, with their cell counts."""
    min_hashes = ", ".join(f"min(hash({seed}, cell))" for seed in range(n_trees))
    signatures = materialize(
        cells.withColumn("cell", xxhash64("cell_lat", "cell_lon"))
        .groupBy("track_id")
        .agg(
            count("*").alias("n_cells"), expr(f"array({min_hashes})").alias("signature")
        )
        .where(col("n_cells") >= min_cells)
    )
    root, *path = (
        get("signature", (col("tree") + offset) % n_trees) for offset in _TREE_OFFSETS
    )
    leaves = signatures.withColumn(
        "tree", explode(sequence(lit(0), lit(n_trees - 1)))
    ).select(
        "tree",
        root.alias("root"),
        array(*path).alias("path"),
        # Tie-breaker within a path: identical routes stay adjacent, and the rest sort differently in each tree.
        F.hash("tree", "signature").alias("leaf"),
        "track_id",
        "n_cells",
    )
    track = struct("track_id", "n_cells")
    return (
        Series.of(leaves, ["tree", "root"], ["path", "leaf", "track_id"])
        .scan(neighbour=previous_row("track_id", "n_cells"))
        .rows.where(all_not_null("neighbour"))
        .select(
            least(track, "neighbour").alias("first"),
            greatest(track, "neighbour").alias("second"),
        )
        .select("first.*", "second.*")
        .toDF("track_id", "n_cells", "other_id", "other_n_cells")
        .distinct()
    )


def _with_similarity(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Add each pair's Jaccard ``similarity``, using bitmaps of 8x8 cells to avoid collecting a route into one row."""
    tile_id = shiftright("cell_lat", 3).cast("bigint") * 2**32 + shiftright(
        "cell_lon", 3
    )
    cell_mask = expr("shiftleft(1L, (cell_lat & 7) * 8 + (cell_lon & 7))")
    bitmaps = cells.groupBy("track_id", tile_id.alias("patch")).agg(
        bit_or(cell_mask).alias("bits")
    )
    n_shared = F.sum(bit_count(col("bits").bitwiseAND(col("other_bits"))))
    return (
        lookup_join(bitmaps, pairs, ["track_id"], spread_by=["patch"])
        .join(bitmaps.toDF("other_id", "patch", "other_bits"), ["other_id", "patch"])
        .groupBy(*pairs.columns)
        .agg(
            (n_shared / (col("n_cells") + col("other_n_cells") - n_shared)).alias(
                "similarity"
            )
        )
    )


@job
def similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ride to another with nearly the same route, for comparison."""
    return match_routes(read_table(spark, data_dir, "track_points"))
