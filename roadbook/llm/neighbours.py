"""Approximate nearest neighbours by cosine similarity, using query-aware LSH (QALSH; Huang et al., 2015).

Unit vectors are projected onto random directions, and each projection is kept as a sorted array. A vector collides with
a query in a projection if it falls in a window centred on the query's projected value. Widening the windows replaces
rehashing at a larger radius (virtual rehashing), and only newly covered entries are counted. Candidates with enough
collisions are verified by exact cosine similarity. The search stops once ``k`` verified vectors lie within the radius.

The index is hash-partitioned by id into blocks of bounded size, so duplicate vectors do not cause skew. Each query
block is joined to each index block as a single row (a tile), which emits at most ``k`` results per query. Only the sort
order of each projection is stored, because recomputing the values is cheaper than shuffling them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from roadbook.operators.lookup import lookup_join
from roadbook.session import parallelism
from roadbook.workspace import materialize

# Window half-width as a multiple of the radius. At this width, collisions are most informative about distance.
_HALF_WINDOW = 1.5
# Fractional reduction in collision count variance when the directions are orthogonal and span the space.
_ORTHOGONAL_SAVING = 0.65
_INITIAL_RADIUS = 1 / 16
_LEAST_STEP, _GREATEST_STEP = 1.15, 4.0
# Maximum number of pages per sorted array. A window includes every page it overlaps.
_PAGES = 512

_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LshConfig:
    """Configuration for building and searching the LSH index.

    More ``projections`` leave fewer candidates to verify. A task holds about twice ``block_rows`` vectors at a time.
    ``miss_rate`` is the probability of missing a vector at the edge of the search radius; it is lower for closer ones.
    """

    projections: int = 96
    block_rows: int = 8192
    miss_rate: float = 0.02
    seed: int = 0

    def directions(self, dims: int) -> np.ndarray:
        """Return a random projection matrix, scaled so that a vector's mean squared projection is its squared norm."""
        min_dim, max_dim = sorted((dims, self.projections))
        basis = np.linalg.qr(
            np.random.default_rng(self.seed).standard_normal((max_dim, min_dim))
        )[0] * math.sqrt(max_dim)
        return basis if dims >= self.projections else basis.T

    def threshold(self, dims: int) -> int:
        """Return the minimum number of collisions for a vector to become a candidate for verification."""
        normal = NormalDist()
        collision_prob = 2 * normal.cdf(_HALF_WINDOW) - 1
        variance = (
            self.projections
            * collision_prob
            * (1 - collision_prob)
            * (1 - _ORTHOGONAL_SAVING * min(self.projections / dims, 1))
        )
        return max(
            math.floor(
                self.projections * collision_prob
                + normal.inv_cdf(self.miss_rate) * math.sqrt(variance)
            ),
            1,
        )


def build_index(vectors: DataFrame, hashing: LshConfig = LshConfig()) -> DataFrame:
    """Build an index of ``vectors`` (``vec_id``, ``embedding``) with one row per block. It can be saved as a table.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or contain a null or non-finite value.
    Rows are deduplicated by id and dimension, keeping the vector that sorts first. Other columns are ignored.
    """
    schema = f"{_block_schema(vectors)}, sorted_places binary"
    return _group_into_blocks(vectors, hashing).applyInArrow(
        lambda rows: _index_block(rows, hashing), schema
    )


def nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int, hashing: LshConfig = LshConfig()
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and exact cosine ``score`` of each query's top ``k`` matches.

    ``queries`` follow the same input rules as in `build_index`, and ``hashing`` must match the config used there.
    Each query is compared with vectors of the same dimension, excluding the one with its own id. If there are fewer
    than ``k``, all are returned. Ties go to the smaller ``vec_id``.
    """
    index = materialize(index).withColumnRenamed("block", "index_block")
    query_blocks = materialize(
        _group_into_blocks(queries, hashing).applyInArrow(
            _pack_block, _block_schema(queries)
        )
    )
    query_blocks = query_blocks.toDF(
        "dims", "query_block", "query_ids", "query_vectors"
    )

    # Set the partition count explicitly, or Spark would coalesce partitions that are small but expensive to process.
    join_keys = ["dims", "index_block", "query_block"]
    n_partitions = parallelism(index.sparkSession)
    left = _replicate_blocks(index, query_blocks, "query_block").repartition(
        n_partitions, *join_keys
    )
    right = _replicate_blocks(query_blocks, index, "index_block").repartition(
        n_partitions, *join_keys
    )
    tiles = left.join(right.hint("merge"), join_keys)
    matches = tiles.mapInArrow(
        partial(_search_tiles, k=k, hashing=hashing),
        "query_id long, vec_id long, score double",
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


class SearchBlock:
    """An index block deserialised for searching."""

    def __init__(
        self, block_data: dict[str, np.ndarray | bytes], dims: int, hashing: LshConfig
    ):
        self.ids = block_data["ids"]
        self._vectors = _to_scaled_matrix(block_data["vectors"], dims)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._directions = hashing.directions(dims)
        self._threshold = hashing.threshold(dims)
        projected = _project_vectors(self._vectors, self._directions)
        sort_indices = np.frombuffer(
            block_data["sorted_places"], np.min_scalar_type(len(self.ids))
        ).reshape(projected.shape)
        sorted_values = np.take_along_axis(projected, sort_indices, axis=1).astype(
            np.float32
        )

        page_rows = math.ceil(len(self.ids) / _PAGES)
        page_starts = np.arange(0, len(self.ids), page_rows)
        self._lows, self._highs = (
            ufunc.reduceat(sorted_values, page_starts, axis=1)
            for ufunc in (np.minimum, np.maximum)
        )
        # Pad the last page with a sentinel index one past the last vector.
        padded = np.pad(
            sort_indices,
            ((0, 0), (0, -len(self.ids) % page_rows)),
            constant_values=len(self.ids),
        )
        self._pages = padded.reshape(-1, page_rows)

    def verified(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine scores of all vectors that reach the collision threshold during the search."""
        norm = np.linalg.norm(query)
        centres = (query / norm @ self._directions).astype(np.float32)[:, None]
        page_distances = np.maximum(self._lows - centres, centres - self._highs).ravel()
        collisions = np.zeros(len(self.ids), np.int64)
        is_pending = self.ids != query_id
        verified_indices = np.empty(0, np.int64)
        scores = np.empty(0)
        radius = _INITIAL_RADIUS
        is_visited = np.zeros(len(self._pages), bool)
        while is_pending.any():
            in_window = page_distances <= np.float32(_HALF_WINDOW * radius)
            new_pages = self._pages.compress(in_window & ~is_visited, axis=0)
            is_visited = in_window
            collisions += np.bincount(new_pages.ravel(), minlength=len(self.ids))[
                : len(self.ids)
            ]

            candidates = np.flatnonzero(is_pending & (collisions >= self._threshold))
            is_pending[candidates] = False
            # Sum row by row so that identical vectors get exactly the same score regardless of position.
            cosines = (self._vectors[candidates] * query).sum(axis=1) / (
                self._norms[candidates] * norm
            )
            verified_indices = np.append(verified_indices, candidates)
            scores = np.append(scores, cosines)

            kth_distance = (
                math.sqrt(max(2 - 2 * np.partition(scores, -k)[-k], 0))
                if len(scores) >= k
                else math.inf
            )
            if kth_distance <= radius:
                break
            # Collision counts grow no faster than the radius, so take larger steps while all are far below the threshold.
            step = self._threshold / collisions.max(where=is_pending, initial=1)
            radius = min(
                radius * min(max(step, _LEAST_STEP), _GREATEST_STEP), kth_distance
            )
        return self.ids[verified_indices], scores


def _group_into_blocks(vectors: DataFrame, hashing: LshConfig) -> GroupedData:
    """Drop invalid vectors, deduplicate by id and dimension, and group into blocks of the same dimension."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    valid_vectors = vectors.where(
        isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    )
    cast_vector = vector.cast(_vector_type(vectors)).alias("embedding")
    valid_vectors = valid_vectors.select(
        col("vec_id").cast("bigint"), cast_vector, size(vector).alias("dims")
    )
    block_counts = valid_vectors.groupBy("dims").agg(
        ceil(count("*") / hashing.block_rows).alias("n_blocks")
    )
    deduplicated = valid_vectors.groupBy("vec_id", "dims").agg(
        F.min(vector).alias("embedding")
    )
    joined = lookup_join(deduplicated, block_counts, ["dims"], spread_by=["vec_id"])
    return joined.withColumn(
        "block", pmod(xxhash64("vec_id"), col("n_blocks"))
    ).groupBy("dims", "block")


def _vector_type(vectors: DataFrame) -> str:
    """Return the embedding storage type. Float vectors stay single precision until a task loads them."""
    return (
        "array<float>"
        if ("embedding", "array<float>") in vectors.dtypes
        else "array<double>"
    )


def _block_schema(vectors: DataFrame) -> str:
    return f"dims int, block bigint, ids array<bigint>, vectors {_vector_type(vectors)}"


def _replicate_blocks(
    blocks: DataFrame, other_blocks: DataFrame, block_col: str
) -> DataFrame:
    """Replicate each block for every possible ``block_col`` value of the ``other_blocks`` with the same dimension."""
    max_block_ids = other_blocks.groupBy("dims").agg(F.max(block_col).alias("last"))
    return (
        lookup_join(blocks, max_block_ids, ["dims"])
        .withColumn(block_col, explode(sequence(lit(0), "last")))
        .drop("last")
    )


def _pack_block(rows: pa.Table) -> pa.Table:
    """Pack a block's ids and vectors into a single row."""
    rows = rows.sort_by("vec_id").combine_chunks()
    ids = rows["vec_id"].chunk(0)
    vectors = rows["embedding"].chunk(0).flatten()
    key = {name: rows[name][:1] for name in ("dims", "block")}
    return pa.table(
        {
            **key,
            "ids": _to_single_list_array(ids),
            "vectors": _to_single_list_array(vectors),
        }
    )


def _index_block(rows: pa.Table, hashing: LshConfig) -> pa.Table:
    block = _pack_block(rows)
    dims = rows["dims"][0].as_py()
    vectors = _to_scaled_matrix(block["vectors"][0].values.to_numpy(), dims)
    sort_indices = np.argsort(
        _project_vectors(vectors, hashing.directions(dims)), axis=1
    )
    return block.append_column(
        "sorted_places",
        pa.array([sort_indices.astype(np.min_scalar_type(len(vectors))).tobytes()]),
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int, hashing: LshConfig
) -> Iterator[pa.RecordBatch]:
    for tile in (tile for batch in batches for tile in batch.to_struct_array()):
        dims = tile["dims"].as_py()
        arrays = {
            name: value.values.to_numpy()
            for name, value in tile.items()
            if isinstance(value, pa.ListScalar)
        }
        block, matches = (
            SearchBlock(
                {**arrays, "sorted_places": tile["sorted_places"].as_py()},
                dims,
                hashing,
            ),
            [],
        )
        for query_id, query in zip(
            arrays["query_ids"], _to_scaled_matrix(arrays["query_vectors"], dims)
        ):
            ids, scores = block.verified(query_id, query, k)
            top_k = np.lexsort((ids, -scores))[:k]
            matches.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*matches)], schema=_MATCHES_SCHEMA
        )


def _to_scaled_matrix(flat_values: np.ndarray, dims: int) -> np.ndarray:
    """Return a float64 matrix with rows scaled by powers of two, which avoids overflow and preserves cosines."""
    vectors = flat_values.astype(float).reshape(-1, dims)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _project_vectors(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Normalise the vectors to unit length and project them, returning one row per direction."""
    return directions.T @ (vectors.T / np.linalg.norm(vectors, axis=1))


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
