"""Window functions that a `roadbook.operators.series.Series` can evaluate slice by slice."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from roadbook.functions.values import as_column
from roadbook.operators.slicing import SLICE_COL

# An aggregate that can merge its own partial results: ``F.sum``, ``F.min`` or ``F.max``.
Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class Scan:
    """A window function, decomposed into the steps needed to evaluate it slice by slice."""

    # Evaluates the window function within a single slice.
    within: Callable[[WindowSpec], Column]
    # Aggregates a slice into a summary for the other slices, given the rows' sort key.
    summary: Callable[[Column], Column]
    # Computes a slice's carry-in value from the summaries, over a window of its key's slices, including empty ones.
    carry: Callable[[Column, WindowSpec], Column]
    # Merges the slice-local value and the carry-in value into the final result.
    combine: Callable[[Column, Column], Column] = coalesce
    # -1 if the function reads only the previous row, 1 if it reads only the next row.
    neighbour: int | None = None
    # Filter for the summary's candidate rows. Set only if the summary selects a value, so duplicates cannot affect it.
    heeds: Column | None = None


def rows_before(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def rows_so_far(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def all_rows(window: WindowSpec) -> WindowSpec:
    """Return the window frame that covers the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _last_before(summary: Column, window: WindowSpec) -> Column:
    return last(summary, ignorenulls=True).over(rows_before(window))


def _last_value_scan(value: Column, frame: Callable[[WindowSpec], WindowSpec]) -> Scan:
    return Scan(
        within=lambda window: last(value, ignorenulls=True).over(frame(window)),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=_last_before,
        heeds=value.isNotNull(),
    )


def _max_scan(value: Column | str, frame: Callable[[WindowSpec], WindowSpec]) -> Scan:
    return Scan(
        within=lambda window: F.max(value).over(frame(window)),
        summary=lambda sort_key: F.max(value),
        carry=lambda summary, window: F.max(summary).over(rows_before(window)),
        combine=greatest,
    )


def previous_row(*columns: Column | str) -> Scan:
    """Return a scan for the previous row's columns as a struct; null on the key's first row."""
    value = struct(*columns)
    return Scan(
        within=lambda window: lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        carry=_last_before,
        neighbour=-1,
    )


def next_row(*columns: Column | str) -> Scan:
    """Return a scan for the next row's columns as a struct; null on the key's last row."""
    value = struct(*columns)
    return Scan(
        within=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        carry=lambda summary, window: _last_before(
            summary, window.orderBy(desc(SLICE_COL))
        ),
        neighbour=1,
    )


def previous(value: Column | str) -> Scan:
    """Return a scan for the last non-null value before the current row."""
    return _last_value_scan(as_column(value), rows_before)


def held(value: Column | str) -> Scan:
    """Return a forward-fill scan: the last non-null value up to and including the current row."""
    return _last_value_scan(as_column(value), rows_so_far)


def max_before(value: Column | str) -> Scan:
    """Return a scan for the maximum value before the current row."""
    return _max_scan(value, rows_before)


def running_max(value: Column | str) -> Scan:
    """Return a scan for the maximum value up to and including the current row."""
    return _max_scan(value, rows_so_far)


def running_sum(value: Column | str) -> Scan:
    """Return a scan for the sum of a non-null value up to and including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(rows_so_far(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(rows_before(window)),
        combine=lambda local_value, carry_in: local_value + coalesce(carry_in, lit(0)),
    )


def running_count(condition: Column | None = None) -> Scan:
    """Return a scan that counts rows up to and including the current row, optionally filtered by ``condition``."""
    return running_sum(lit(1) if condition is None else when(condition, 1).otherwise(0))


def aggregate_over_key(aggregate: Aggregate, value: Column | str) -> Scan:
    """Return a scan that aggregates a value over all rows with the same key."""
    return Scan(
        within=lambda window: aggregate(value).over(all_rows(window)),
        summary=lambda sort_key: aggregate(value),
        carry=lambda summary, window: aggregate(summary).over(all_rows(window)),
        combine=lambda local_value, carry_in: coalesce(carry_in, local_value),
    )
