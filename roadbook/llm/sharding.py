"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the key and its name, divided by its
subtree weight, and the lowest score is selected (CRUSH straw buckets, Weil et al., 2006). Each shard receives keys in
proportion to its weight, at a lookup cost of tree depth times fan-out. Sibling scores are independent, so a key only
moves into a subtree that gained weight or out of one that lost weight. Adding shards as a new region never moves keys
between existing shards.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    floor,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from roadbook.llm.corpus import nested_literal, pack_documents
from roadbook.llm.running import choose_bucket_bits, with_exclusive_prefix_sums


class Shard(NamedTuple):
    """A leaf of the layout tree. A shard with weight 0 receives no rows."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_layout(
    n_regions: int, racks_per_region: int, shards_per_rack: int
) -> list[Shard]:
    """Build a full tree of equally weighted shards, numbered from 0."""
    shards_per_region = racks_per_region * shards_per_rack
    shard_numbers = range(n_regions * shards_per_region)
    return [
        Shard(
            f"region-{n // shards_per_region}",
            f"rack-{n % shards_per_region // shards_per_rack}",
            n,
        )
        for n in shard_numbers
    ]


def add_shard(layout: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the layout with one more shard in a new region, so that no rows move between existing shards."""
    shard_number = max(shard.number for shard in layout) + 1
    return [*layout, Shard(f"expansion-{shard_number}", "rack-0", shard_number, weight)]


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Null keys are treated like any other key."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must differ")
    if not all(0 <= shard.weight < math.inf for shard in layout) or not any(
        shard.weight for shard in layout
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, child.salt), 12) + 0.5) / 2.0**52
        return struct(
            (-log(uniform) / child.weight).alias("draw"), child.node.alias("node")
        )

    node = lit(0)
    for children_by_node in _build_tree_levels(
        [shard for shard in layout if shard.weight]
    ):
        node = array_min(
            transform(nested_literal(children_by_node)[node], score_child)
        )["node"]
    return node.cast("int")


def assign_shards(
    docs: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the zero-based row number within the shard), replacing any columns of those names.

    Rows with the same ``key``, including null, go to the same shard regardless of skew. Slots are ordered by a hash of
    ``doc_id``, giving each shard a deterministic pseudo-random order. Rows with duplicate or null ids are all kept and
    get consecutive slots in arbitrary order. Other columns do not affect the assignment.
    """
    keys = shard_for_key(col(key), layout).alias("shard"), xxhash64("doc_id").alias(
        "rank"
    )
    packed_docs = pack_documents(docs.drop("shard", "slot"), *keys)
    bucket_expr = shiftright("rank", 64 - choose_bucket_bits(docs.sparkSession))
    order = ["rank", "document.doc_id"]
    return with_exclusive_prefix_sums(
        packed_docs, ["shard"], bucket_expr, order, slot=lit(1)
    ).select("document.*", "shard", "slot")


def write_shards(
    docs: DataFrame, layout: Sequence[Shard], folder: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``."""
    partitioned = assign_shards(docs, layout).repartition(
        "shard", floor(col("slot") / rows_per_file)
    )
    writer = partitioned.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(folder)


def _build_tree_levels(layout: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return the nodes at each tree level, grouped by parent. A shard's node id is its shard number."""
    levels, parent_ids = [], {(): 0}
    for depth in (1, 2, 3):
        weights: dict[tuple, float] = {}
        for shard in layout:
            weights[shard[:depth]] = weights.get(shard[:depth], 0.0) + shard.weight
        node_ids = {
            path: path[-1] if depth == 3 else index
            for index, path in enumerate(weights)
        }
        children: list[list[dict]] = [[] for _ in parent_ids]
        for path, weight in weights.items():
            salt = xxh64_intdigest("\0".join(map(str, path)).encode())
            children[parent_ids[path[:-1]]].append(
                {"node": node_ids[path], "salt": salt, "weight": weight}
            )
        levels.append(children)
        parent_ids = node_ids
    return levels
