"""Range-partition skewed keys, which are too large for one task, into consecutive slices of their sort order.

A hash sample identifies the skewed keys and their split points. The sample only affects how the work is
distributed: every row is processed, and any choice of split points gives the same result.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from roadbook.functions.values import with_columns_evaluated_once
from roadbook.operators.groups import group_bounds
from roadbook.operators.sizing import (
    estimate_size_bytes,
    hash_sample,
    is_below_skew_threshold,
    get_min_skew_threshold,
    get_max_rows_per_task,
)
from roadbook.workspace import materialize

SLICE_COL = "_slice"
IS_SLICE_END_COL = "_ends_slice"

# Caps the sample size, and therefore the number of slices and the size of all per-slice broadcasts.
_MAX_SAMPLES = 2**20
# Each key's slice IDs start at a multiple of this value.
SLICE_IDS_PER_KEY = _MAX_SAMPLES
_SAMPLES_PER_SKEW_THRESHOLD = 128
_MIN_SAMPLES_PER_SLICE = 4
# Slices are hash-partitioned, so several per task are needed to balance the load.
_SLICES_PER_TASK = 10


class SlicedKeys(NamedTuple):
    """The slice layout of the skewed keys. Slice IDs are consecutive within a key and unique across keys."""

    # Adds `SLICE_COL` (null for unsplit keys) and `IS_SLICE_END_COL` (true for rows at a split point).
    locate: Callable[[DataFrame], DataFrame]
    # One row per slice, with its key columns and `SLICE_COL`.
    slices: DataFrame
    # Whether the rows tied on one key and sort position exceed the target slice size. Ties cannot be split.
    has_heap: bool


def split_skewed_keys(
    df: DataFrame, by: Sequence[str], order: Sequence[str], has_duplicates: bool
) -> SlicedKeys | None:
    """Split the keys that exceed the per-task row limit into slices. Returns None if no key is skewed."""
    spark = df.sparkSession
    positions = df.select(*by, *order)
    if is_below_skew_threshold(positions):
        return None
    sample, rate = _collect_sorted_sample(positions, has_duplicates)
    samples_per_task = get_max_rows_per_task(spark, sample.num_rows / rate) * rate
    stride = max(int(samples_per_task / _SLICES_PER_TASK), _MIN_SAMPLES_PER_SLICE)
    bounds = group_bounds(sample, by)
    skewed_keys = np.flatnonzero(np.diff(bounds) > max(samples_per_task, stride))
    if not len(skewed_keys):
        return None

    split_indices = [
        np.arange(bounds[key] + stride - 1, bounds[key + 1] - 1, stride)
        for key in skewed_keys
    ]
    split_counts = [len(indices) for indices in split_indices]
    split_values = (
        sample.select(order)
        .take(np.concatenate(split_indices))
        .to_struct_array()
        .combine_chunks()
    )
    split_points = spark.createDataFrame(
        sample.select(by)
        .take(bounds[skewed_keys])
        .append_column(
            "_cuts",
            pa.ListArray.from_arrays(np.cumsum([0, *split_counts]), split_values),
        )
        .append_column(
            "_first_slice", pa.array(np.arange(len(skewed_keys)) * SLICE_IDS_PER_KEY)
        )
    )
    slice_ids = sequence("_first_slice", col("_first_slice") + size("_cuts"))
    slices = split_points.coalesce(1).select(*by, explode(slice_ids).alias(SLICE_COL))
    has_oversized_ties = bool(
        np.diff(group_bounds(sample, ["_position_hash"])).max() > stride
    )
    assign_slices = partial(
        _assign_slices,
        cuts=split_points,
        by=by,
        order=order,
        n_halvings=max(split_counts).bit_length(),
    )
    return SlicedKeys(assign_slices, slices, has_oversized_ties)


def _collect_sorted_sample(
    positions: DataFrame, has_duplicates: bool
) -> tuple[pa.Table, float]:
    """Collect a sorted sample of bounded size in one pass over the input, and return it with its sampling rate."""
    position_hash = xxhash64(*positions.columns)
    # Duplicates share a hash, so sampling on it alone would select all of them or none, however many there are.
    keyed_positions = positions.withColumn(
        "_lot", monotonically_increasing_id() if has_duplicates else position_hash
    )
    rate = min(
        _SAMPLES_PER_SKEW_THRESHOLD / get_min_skew_threshold(positions.sparkSession),
        1.0,
    )
    sample = hash_sample(keyed_positions, ["_lot"], rate)
    if estimate_size_bytes(positions) * rate > _MAX_SAMPLES:
        sample = materialize(sample)
        rate /= max(2 * sample.count() / _MAX_SAMPLES, 1.0)
        sample = hash_sample(sample, ["_lot"], rate)
    sorted_sample = sample.limit(_MAX_SAMPLES).orderBy(*positions.columns)
    # Arrow cannot return a null struct whose fields are declared non-nullable.
    nullable_cols = (
        col(field.name).cast(field.dataType) for field in positions.schema.toNullable()
    )
    return (
        sorted_sample.select(
            *nullable_cols, position_hash.alias("_position_hash")
        ).toArrow(),
        rate,
    )


def _assign_slices(
    df: DataFrame,
    cuts: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    n_halvings: int,
) -> DataFrame:
    """Assign each row to a slice by binary search over its key's split points. The key join is null-safe."""
    key_aliases = {key: f"_twin{index}" for index, key in enumerate(by)}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    joined = df.join(
        broadcast(cuts.withColumnsRenamed(key_aliases)), join_condition, "left"
    ).withColumns(
        {
            "_position": when(col("_cuts").isNotNull(), struct(*order)),
            "_n_passed": lit(0),
        }
    )
    position = col("_position")
    slice_offset = col("_n_passed")
    # Unroll the binary search so that it is compiled with the join and never copies the array.
    for bit in reversed(range(n_halvings)):
        is_after_split = position > get("_cuts", slice_offset.bitwiseOR(2**bit - 1))
        joined = joined.withColumn(
            "_n_passed",
            when(is_after_split, slice_offset.bitwiseOR(2**bit)).otherwise(
                slice_offset
            ),
        )
    is_slice_end = (position == get("_cuts", slice_offset)).eqNullSafe(True)
    # If inlined into a filter, the search expression would triple in size with every step.
    assigned = with_columns_evaluated_once(
        joined,
        {SLICE_COL: col("_first_slice") + slice_offset, IS_SLICE_END_COL: is_slice_end},
    )
    return assigned.select(*df.columns, SLICE_COL, IS_SLICE_END_COL)
