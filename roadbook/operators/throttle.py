"""Throttle rows per key: accept a row only if a minimum gap has elapsed since the last accepted one.

Each decision depends on the previous one, so a window function cannot express this. Skewed keys still run in
parallel. Each slice computes its possible *paths*: if the incoming due time is at most ``latest_entry``, the
slice accepts ``n_accepted`` rows and the next row is due at ``due_after``. Following these paths from the
start of the key gives each slice's actual entry state, after which the slices run independently.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    broadcast,
    col,
    lit,
    try_element_at,
    unix_micros,
    when,
)

from roadbook.functions.times import micros, micros_between
from roadbook.functions.values import floor_div
from roadbook.operators.groups import epoch_micros, map_groups
from roadbook.operators.scans import max_before
from roadbook.operators.series import Series
from roadbook.operators.sizing import get_min_skew_threshold
from roadbook.operators.slicing import SLICE_IDS_PER_KEY, SLICE_COL
from roadbook.workspace import materialize

_MIN_DUE_TIME = -(2**63)
_PATH_COLS = ("latest_entry", "due_after", "n_accepted")
_ENTRY_STATE_COLS = (SLICE_COL, "_due", "_n_before")
_SLICES_PER_BLOCK = 16


def throttle(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    time_col: str,
    gap: timedelta,
    row_number_col: str,
) -> DataFrame:
    """Keep each key's first row and every later row timestamped at least ``gap`` after the last accepted one.

    ``time_col`` must be non-null but need not increase with ``order``. ``row_number_col`` counts from 1 per key.
    """
    return throttle_series(Series.of(df, by, order), time_col, gap, row_number_col)


def throttle_series(
    series: Series, time_col: str, gap: timedelta, row_number_col: str
) -> DataFrame:
    """Apply `throttle` to an existing series, so that a series used more than once is only sampled once."""
    gap_us = _to_positive_micros(gap)
    columns = series.rows.columns
    if series.is_sliced:
        paths = _merge_slice_paths(
            _build_row_paths(series.cut_keys(), time_col, gap_us),
            ["latest_entry"],
            gap_us,
        )
        is_eligible = col(SLICE_COL).isNull() | (unix_micros(time_col) >= col("_due"))
        series = series.with_carried(_entries(paths, gap_us, SLICE_IDS_PER_KEY)).where(
            is_eligible
        )

    def throttle_batch(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        times = epoch_micros(table[time_col])
        accepted_indices, row_numbers = [], []
        for start, end, due, count in _iter_group_entry_states(table, bounds):
            # An accepted row is always later than all preceding rows, so a binary search of the running maximum finds it.
            running_max = memoryview(np.maximum.accumulate(times[start:end]))
            while (index := bisect_left(running_max, due)) < len(running_max):
                due = running_max[index] + gap_us
                count = count + 1
                accepted_indices.append(start + index)
                row_numbers.append(count)
        result = table.select(columns).take(pa.array(accepted_indices, pa.int64()))
        return result.append_column(row_number_col, pa.array(row_numbers, pa.int64()))

    return series.map_parts(throttle_batch, columns, f"{row_number_col} bigint")


def throttle_array(rows: Column, time_field: str, gap: timedelta) -> Column:
    """Apply `throttle` to an already sorted array of structs, without a shuffle."""
    gap_us = _to_positive_micros(gap)

    def append_if_due(accepted: Column, row: Column) -> Column:
        is_early = (
            micros_between(
                try_element_at(accepted, lit(-1))[time_field], row[time_field]
            )
            < gap_us
        )
        return when(is_early, accepted).otherwise(array_append(accepted, row))

    return aggregate(rows, F.slice(rows, 1, 0), append_if_due)


def _to_positive_micros(gap: timedelta) -> int:
    if gap <= timedelta(0):
        raise ValueError(f"the gap must be positive, not {gap}")
    return micros(gap)


def _iter_group_entry_states(
    table: pa.Table, bounds: np.ndarray
) -> Iterator[tuple[int, int, int, int]]:
    """Iterate over each group's start, end, earliest acceptable time and count of previously accepted rows."""

    def get_initial_values(column: str, default: int) -> list[int]:
        if column not in table.column_names:
            return [default] * (len(bounds) - 1)
        return table[column].take(bounds[:-1]).fill_null(default).to_pylist()

    return zip(
        bounds[:-1].tolist(),
        bounds[1:].tolist(),
        get_initial_values("_due", _MIN_DUE_TIME),
        get_initial_values("_n_before", 0),
    )


def _build_row_paths(series: Series, time_col: str, gap_us: int) -> DataFrame:
    """Build one path per row, dropping rows that are no later than a preceding row and so can never be accepted."""
    if series.order[0] != time_col:
        series = series.scan(_latest=max_before(time_col)).where(
            ~(col(time_col) <= col("_latest")).eqNullSafe(True)
        )
    time_us = unix_micros(time_col)
    return series.frame.select(SLICE_COL, time_us, time_us + gap_us, lit(1)).toDF(
        SLICE_COL, *_PATH_COLS
    )


def _merge_slice_paths(
    paths: DataFrame, order: Sequence[str], gap_us: int
) -> DataFrame:
    """Merge the partial paths within each slice into paths that cover the whole slice."""

    def merge_paths(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        partial_paths = np.array([table[name].to_numpy() for name in _PATH_COLS])
        merged_paths = [
            _resolve_paths(*partial_paths[:, start:end], gap_us)
            for start, end in pairwise(bounds)
        ]
        slice_ids = table[SLICE_COL].take(
            np.repeat(bounds[:-1], [len(slice_paths) for slice_paths in merged_paths])
        )
        return pa.table(
            [slice_ids, *np.concatenate(merged_paths).T], names=[SLICE_COL, *_PATH_COLS]
        )

    return map_groups(
        paths,
        [SLICE_COL],
        order,
        merge_paths,
        [],
        _build_bigint_schema(SLICE_COL, *_PATH_COLS),
    )


def _resolve_paths(
    latest_entry: np.ndarray, due_after: np.ndarray, n_accepted: np.ndarray, gap_us: int
) -> np.ndarray:
    """Resolve the paths through one slice by pointer doubling.

    A slice can only be entered within one gap of its start, and paths that converge never diverge again.
    """
    successor = np.searchsorted(latest_entry, due_after)
    is_last = successor == len(successor)
    jump_target = np.where(is_last, np.arange(len(successor)), successor)
    jump_count = np.where(is_last, 0, n_accepted)
    entries = slice(0, np.searchsorted(latest_entry, latest_entry[0] + gap_us) + 1)
    while not is_last[jump_target[entries]].all():
        jump_target, jump_count = (
            jump_target[jump_target],
            jump_count + jump_count[jump_target],
        )
    last = jump_target[entries]
    paths = np.column_stack(
        [latest_entry[entries], due_after[last], jump_count[entries] + n_accepted[last]]
    )
    differs_from_next = np.append((paths[1:, 1:] != paths[:-1, 1:]).any(axis=1), True)
    return paths[differs_from_next]


def _entries(paths: DataFrame, gap_us: int, slice_ids_per_key: int) -> DataFrame:
    """Compute the entry state (``_due`` and ``_n_before``) of every slice that accepts a row.

    If a high-frequency key has too many paths for one task, blocks of consecutive slices are first resolved
    recursively, with each block treated as a single slice.
    """

    def follow_paths(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        slice_ids, latest_entry, due_after, n_accepted = (
            table[name].to_numpy() for name in ("member", *_PATH_COLS)
        )
        entry_states = []
        for start, end, due, count in _iter_group_entry_states(table, bounds):
            while (path_index := bisect_left(latest_entry, due, start, end)) < end:
                entry_states.append((slice_ids[path_index], due, count))
                due = due_after[path_index]
                count = count + n_accepted[path_index]
        return pa.table(
            list(
                np.array(entry_states, dtype=np.int64)
                .reshape(-1, len(_ENTRY_STATE_COLS))
                .T
            ),
            names=list(_ENTRY_STATE_COLS),
        )

    paths = materialize(paths)
    fits_in_task = (
        slice_ids_per_key <= _SLICES_PER_BLOCK
        or paths.count() <= get_min_skew_threshold(paths.sparkSession)
    )
    block_id = floor_div(
        SLICE_COL, slice_ids_per_key if fits_in_task else _SLICES_PER_BLOCK
    )
    order = ["member", "latest_entry"]
    block_paths = paths.withColumns({"member": col(SLICE_COL), SLICE_COL: block_id})
    if not fits_in_task:
        block_states = _entries(
            _merge_slice_paths(block_paths, order, gap_us),
            gap_us,
            slice_ids_per_key // _SLICES_PER_BLOCK,
        )
        block_paths = block_paths.join(broadcast(block_states), SLICE_COL)
    return materialize(
        map_groups(
            block_paths,
            [SLICE_COL],
            order,
            follow_paths,
            [],
            _build_bigint_schema(*_ENTRY_STATE_COLS),
        )
    )


def _build_bigint_schema(*names: str) -> str:
    return ", ".join(f"{name} bigint" for name in names)
