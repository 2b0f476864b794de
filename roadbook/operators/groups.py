"""Process many small groups per Python call, avoiding the per-group call overhead of ``applyInArrow``."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Takes a sorted table of complete groups and their bounds: group ``i`` spans rows ``bounds[i]:bounds[i + 1]``.
Kernel = Callable[[pa.Table, np.ndarray], pa.Table]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    kernel: Kernel,
    keep_cols: Sequence[str],
    added_schema: str = "",
) -> DataFrame:
    """Apply a kernel to groups of bounded size. It must return ``keep_cols``, then the columns of ``added_schema``."""
    schema = ", ".join(
        filter(None, [df.select(*keep_cols).schema.toNullable().toDDL(), added_schema])
    )

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _rebatch_by_group(batches, keys):
            yield from kernel(table, bounds).to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(apply_kernel, schema)
    )


def epoch_micros(timestamps: pa.ChunkedArray) -> np.ndarray:
    """Convert non-null timestamps to integer microseconds since the epoch."""
    return timestamps.cast(pa.int64()).to_numpy()


def group_bounds(table: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each group, followed by the row count. The input must be sorted by ``keys``."""
    is_boundary = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
    for key in keys:
        previous = table[key][:-1]
        current = table[key][1:]
        changed = pc.coalesce(
            pc.not_equal(previous, current),
            pc.xor(previous.is_null(), current.is_null()),
        )
        is_boundary |= changed.to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(is_boundary) + 1, [table.num_rows]])


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group is split, and yield each table with its group bounds."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = group_bounds(batch, keys)[-2]
        if last_group_start > 0:
            yield _concat_with_bounds(
                [*buffered, batch.slice(0, last_group_start)], keys
            )
            buffered = []
        if batch.num_rows:
            buffered.append(batch.slice(last_group_start))
    if buffered:
        yield _concat_with_bounds(buffered, keys)


def _concat_with_bounds(
    batches: list[pa.RecordBatch], keys: Sequence[str]
) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    return table, group_bounds(table, keys)
