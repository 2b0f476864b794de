"""Connected components by iterative local contraction.

Each task finds the components of its edge partition and labels each with one of its nodes. A node that appears in
several partitions links their labels, which gives a much smaller graph for the next iteration.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sort_array,
    xxhash64,
)

from roadbook.operators.sizing import get_max_rows_per_task
from roadbook.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected edges ``a``, ``b`` with its ``component``, labelled by a member node.

    Node ids are numbers or strings. Edges are range partitioned by node, so ids whose sort order preserves locality
    need fewer iterations.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, component {node_type}"
    contractions = []
    for iteration in itertools.count():
        edges = materialize(edges)
        n_edges = edges.count()
        n_partitions = max(
            math.ceil(n_edges / get_max_rows_per_task(edges.sparkSession, n_edges)), 1
        )
        # Choosing labels by a new hash order in each iteration shrinks even a long chain by a constant factor.
        ranked = edges.select(
            "a",
            "b",
            *(
                xxhash64(endpoint, lit(iteration)).alias(f"{endpoint}_rank")
                for endpoint in "ab"
            ),
        )
        partitioned = (
            ranked.repartitionByRange(n_partitions, "a", "b")
            if n_partitions > 1
            else ranked.coalesce(1)
        )
        labels = materialize(partitioned.mapInArrow(_label_local_components, schema))
        if n_partitions == 1:
            break
        # A node has at most one label per partition.
        labels_by_node = labels.groupBy("node").agg(
            sort_array(collect_set("component")).alias("names")
        )
        contractions.append(
            labels_by_node.select("node", col("names")[0].alias("component"))
        )
        label_edges = labels_by_node.select(
            col("names")[0].alias("a"), explode("names").alias("b")
        )
        edges = label_edges.where(col("a") != col("b")).distinct()

    for contraction in reversed(contractions):
        relabelled = contraction.join(
            labels.toDF("component", "final_name"), "component", "left"
        )
        labels = materialize(
            relabelled.select(
                "node", coalesce("final_name", "component").alias("component")
            )
        )
    return labels


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each component within one edge partition with its lowest-ranked node."""
    partition_batches = list(batches)
    if not partition_batches:
        return
    edges = pa.Table.from_batches(partition_batches)
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).combine_chunks()
    rank_order = np.argsort(np.concatenate([edges["a_rank"], edges["b_rank"]]))
    encoded = endpoints.take(rank_order).dictionary_encode()
    codes = np.empty(len(endpoints), dtype=np.int64)
    codes[rank_order] = encoded.indices.to_numpy()
    a, b = np.split(codes, 2)

    root = np.arange(len(encoded.dictionary))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch(
        {"node": encoded.dictionary, "component": encoded.dictionary.take(root)}
    )
