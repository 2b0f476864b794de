"""Multi-source shortest paths over edges between adjacent map cells.

The map is partitioned into tiles with a fixed number of cells. In each iteration, every tile reached at a lower
cost runs Dijkstra's algorithm locally and emits candidate costs for the cells across its boundary. The number of
iterations therefore scales with the tiles a path crosses, not its edges. Each iteration stores only improved costs.
"""

import heapq
import math
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, lit

from roadbook.functions.values import floor_div
from roadbook.operators.sizing import can_broadcast_row_count
from roadbook.workspace import materialize

_CELL_KEY = ("cell_lat", "cell_lon")
_TILE_KEY = ["tile_lat", "tile_lon"]
_CANDIDATE_COSTS_SCHEMA = (
    "cell_lat int, cell_lon int, cost double, tile_lat bigint, tile_lon bigint"
)
# Compact the results after this many iterations to bound the number of cost rows a task reads per cell.
_PASSES_PER_MERGE = 8


def compute_shortest_path_costs(
    sources: DataFrame, edges: DataFrame, tile_size: int = 256
) -> DataFrame:
    """Return ``cell_lat``, ``cell_lon`` and the minimum ``cost`` for every source cell and every reachable cell.

    Each edge is directed from ``cell_lat``, ``cell_lon`` to ``to_lat``, ``to_lon`` and has a non-negative ``cost``.
    """
    tile_cols = {
        name: floor_div(axis, tile_size) for name, axis in zip(_TILE_KEY, _CELL_KEY)
    }
    edges = materialize(edges.withColumns(tile_cols))
    initial_costs = (
        sources.select(*_CELL_KEY)
        .distinct()
        .withColumns({"cost": lit(0.0), "is_news": lit(True)})
    )
    updates, history = materialize(initial_costs), []
    while frontier_size := updates.where("is_news").count():
        known_costs = reduce(DataFrame.union, history, updates).withColumns(tile_cols)
        active_tiles = (
            updates.where("is_news")
            .withColumns(tile_cols)
            .select(*_TILE_KEY)
            .distinct()
        )
        if can_broadcast_row_count(edges.sparkSession, frontier_size):
            active_tiles = broadcast(active_tiles)
        active_costs, active_edges = (
            df.join(active_tiles, _TILE_KEY, "left_semi") for df in (known_costs, edges)
        )
        candidate_costs = (
            active_costs.groupBy(*_TILE_KEY)
            .cogroup(active_edges.groupBy(*_TILE_KEY))
            .applyInArrow(_relax_tile, _CANDIDATE_COSTS_SCHEMA)
        )

        history.append(updates.withColumn("is_news", lit(False)))
        if len(history) > _PASSES_PER_MERGE:
            history = [
                materialize(_merge_min_costs(history)).withColumn("is_news", lit(False))
            ]
        crosses_boundary = array(*_TILE_KEY) != array(*tile_cols.values())
        updates = materialize(
            candidate_costs.withColumn("is_news", crosses_boundary).drop(*_TILE_KEY)
        )
    return _merge_min_costs([*history, updates])


def _merge_min_costs(cost_dfs: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, cost_dfs)
        .groupBy(*_CELL_KEY)
        .agg(F.min("cost").alias("cost"))
    )


def _relax_tile(known: pa.Table, edges: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm from a tile's frontier and return improved costs for cells in or adjacent to it."""
    adjacency = defaultdict(list)
    for lat, lon, to_lat, to_lon, cost in _to_tuples(
        edges, *_CELL_KEY, "to_lat", "to_lon", "cost"
    ):
        adjacency[lat, lon].append(((to_lat, to_lon), cost))
    # Existing costs sort first on ties, so only strict improvements are propagated.
    min_costs, queue = {}, []
    for cost, is_frontier, lat, lon in sorted(
        _to_tuples(known, "cost", "is_news", *_CELL_KEY)
    ):
        if (lat, lon) not in min_costs:
            min_costs[lat, lon] = cost
            if is_frontier:
                queue.append((cost, (lat, lon)))

    improved = {}
    while queue:
        cost, cell = heapq.heappop(queue)
        if cell in improved:
            continue
        improved[cell] = cost
        for neighbour, edge_cost in adjacency.get(cell, ()):
            if cost + edge_cost < min_costs.get(neighbour, math.inf):
                min_costs[neighbour] = cost + edge_cost
                heapq.heappush(queue, (cost + edge_cost, neighbour))
    return pa.table(
        {
            "cell_lat": pa.array([lat for lat, _ in improved], pa.int32()),
            "cell_lon": pa.array([lon for _, lon in improved], pa.int32()),
            "cost": pa.array(improved.values(), pa.float64()),
            **{name: pa.repeat(known[name][0], len(improved)) for name in _TILE_KEY},
        }
    )


def _to_tuples(table: pa.Table, *columns: str) -> list[tuple]:
    return list(zip(*(table[column].to_pylist() for column in columns)))
