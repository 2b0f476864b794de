"""Skew-tolerant window functions over ordered rows.

``Window.partitionBy("device_id")`` sends all rows with a shared default id to one task. A `Series` first checks
the key sizes and uses a plain window if there is no skew. Otherwise it splits the skewed keys into slices,
evaluates the window within each slice, and handles slice boundaries with the cheapest exact strategy:

- For lag and lead, adjacent slices overlap by their boundary row.
- Runs are pre-aggregated within slices, and only the partial aggregates are merged across boundaries.
- All other scans are corrected with one carry-in value per slice, which takes an extra pass over the split keys.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    first,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from roadbook.operators.groups import Kernel, map_groups
from roadbook.operators.scans import Aggregate, Scan, all_rows, rows_before
from roadbook.operators.slicing import IS_SLICE_END_COL, SLICE_COL, split_skewed_keys
from roadbook.workspace import materialize


@dataclass(frozen=True)
class Series:
    """Rows strictly ordered within each key. ``slices`` lists the slices if any key was split."""

    frame: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    slices: DataFrame | None = None
    has_copies: bool = False
    locate: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        has_copies: bool = False,
        costly: bool = False,
    ) -> "Series":
        """Create a series from rows uniquely identified by ``by`` and ``order``. Large inputs are sampled eagerly.

        Set ``has_copies`` to deduplicate repeated rows. Duplicates are adjacent after sorting, so this needs no
        extra shuffle, unless the sample shows so many that they must be reduced before the window's shuffle.

        A scan that carries values between slices reads the input again. Set ``costly`` to materialize it first
        if it is expensive to recompute, such as after a shuffle or parsing.
        """
        slicing = split_skewed_keys(df, by, order, has_copies)
        if slicing is None:
            return cls(df, tuple(by), tuple(order), has_copies=has_copies)
        if has_copies and slicing.has_heap:
            # Read values from a struct: grouping keys, as used by ``distinct``, normalise -0.0 to 0.0.
            deduplicated_df = df.groupBy(*by, *order).agg(
                first(struct("*")).alias("_row")
            )
            return cls.of(deduplicated_df.select("_row.*"), by, order, costly=costly)
        sliced_df = materialize(slicing.locate(df)) if costly else slicing.locate(df)
        return cls(
            sliced_df,
            tuple(by),
            tuple(order),
            slicing.slices,
            has_copies,
            slicing.locate,
        )

    @property
    def is_sliced(self) -> bool:
        """Whether any key was split into slices."""
        return self.slices is not None

    @property
    def rows(self) -> DataFrame:
        """The deduplicated rows with all columns added so far."""
        return (
            self._distinct.drop(SLICE_COL, IS_SLICE_END_COL)
            if self.is_sliced
            else self._distinct
        )

    @property
    def part(self) -> tuple[str, ...]:
        """The window partition columns: the key, plus the slice id if any key was split."""
        return (*self.by, SLICE_COL) if self.is_sliced else self.by

    def where(self, condition: Column) -> "Series":
        """Filter the series. Subsequent scans see only the matching rows."""
        return self._moved_on(self.frame.where(condition))

    def narrow_to(self, condition: Column) -> "Series":
        """Apply a highly selective filter. A sliced series is then materialized, and split again if still skewed."""
        filtered = self.where(condition)
        return (
            Series.of(materialize(filtered.rows), self.by, self.order)
            if self.is_sliced
            else filtered
        )

    def select(self, *columns: str) -> "Series":
        """Select the given columns along with the partition and ordering columns."""
        return replace(
            self,
            frame=self.frame.select(
                *dict.fromkeys((*self.part, *self.order, *columns))
            ),
        )

    def with_columns(self, **columns: Column) -> "Series":
        """Add columns computed from row-level expressions."""
        return replace(self, frame=self.frame.withColumns(columns))

    def with_notes(self, markers: DataFrame, is_original_col: str) -> "Series":
        """Insert marker rows, each ordered just before the original row with the same sort key.

        ``is_original_col`` is true for original rows and false for markers. Slice boundaries are unchanged.
        """
        markers = (self.locate(markers) if self.is_sliced else markers).withColumn(
            is_original_col, lit(False)
        )
        merged_df = self.frame.withColumn(is_original_col, lit(True)).unionByName(
            markers, allowMissingColumns=True
        )
        return replace(self._moved_on(merged_df), order=(*self.order, is_original_col))

    def stored(self) -> "Series":
        """Materialize the series for reuse."""
        return replace(self, frame=materialize(self.frame))

    def cut_keys(self) -> "Series":
        """Filter to the keys that were split into slices."""
        return self.where(col(SLICE_COL).isNotNull())

    def whole_keys(self) -> "Series":
        """Filter to the keys that were not split."""
        return self.where(col(SLICE_COL).isNull())

    def with_carried(self, carry_df: DataFrame) -> "Series":
        """Left-join a broadcast table with at most one row per `SLICE_COL` value. Unmatched rows get nulls."""
        return replace(
            self, frame=self.frame.join(broadcast(carry_df), SLICE_COL, "left")
        )

    def scan(self, **scans: Scan) -> "Series":
        """Add one column for each scan. All scans of a series share one shuffle and one sort."""
        if not self.is_sliced:
            return self._scan_parts(scans)
        offsets = {scan.neighbour for scan in scans.values()}
        if offsets in ({-1}, {1}) and IS_SLICE_END_COL in self.frame.columns:
            return self._scan_overlapping(scans, looks_ahead=offsets == {1})

        with_carries = self._scan_parts(scans).with_carried(
            materialize(self._carries(scans))
        )
        combined = {
            name: scan.combine(col(name), col(_carry_column_name(name)))
            for name, scan in scans.items()
        }
        return replace(
            with_carries,
            frame=with_carries.frame.withColumns(combined).drop(
                *map(_carry_column_name, scans)
            ),
        )

    def runs(
        self,
        ends: Column,
        among: Column | None = None,
        alike: Sequence[str] = (),
        **aggregations: tuple[Aggregate, Column | str],
    ) -> DataFrame:
        """Aggregate runs of consecutive rows, where a row matching ``ends`` is the last of its run.

        Returns the key, a one-based ``run_no`` and the ``aggregations``. If ``among`` is given, only matching rows
        are aggregated, and runs without any are omitted. ``alike`` lists additional columns to return, which must
        be constant within a run.
        """
        numbered_df = self._distinct.withColumns(
            {
                "run_no": count_if(ends).over(rows_before(self._window)) + 1,
                "_counts": lit(True) if among is None else among,
            }
        )
        agg_exprs = [
            aggregate(value).alias(name)
            for name, (aggregate, value) in aggregations.items()
        ]
        if not self.is_sliced:
            return (
                numbered_df.where("_counts")
                .groupBy(*self.by, "run_no", *alike)
                .agg(*agg_exprs)
            )

        # Always keep each slice's first run, so the number of runs ending in that slice survives the filter.
        partial_runs = materialize(
            numbered_df.withColumn(
                "_n_ends", count_if(ends).over(all_rows(self._window))
            )
            .where(col("_counts") | (col("run_no") == 1))
            .groupBy(*self.part, "_n_ends", "run_no", "_counts", *alike)
            .agg(*agg_exprs)
        )
        slices = (
            partial_runs.where(col(SLICE_COL).isNotNull())
            .select(*self.part, "_n_ends")
            .distinct()
        )
        run_offset = F.sum("_n_ends").over(rows_before(self._slice_window))
        return (
            partial_runs.where("_counts")
            .join(
                broadcast(slices.select(SLICE_COL, run_offset.alias("_n_before"))),
                SLICE_COL,
                "left",
            )
            .groupBy(
                *self.by,
                (col("run_no") + zeroifnull("_n_before")).alias("run_no"),
                *alike,
            )
            .agg(
                *(
                    aggregate(name).alias(name)
                    for name, (aggregate, _) in aggregations.items()
                )
            )
        )

    def map_parts(
        self, kernel: Kernel, keep_cols: Sequence[str], added_schema: str = ""
    ) -> DataFrame:
        """Apply sequential logic that window functions cannot express to each window partition; see `map_groups`."""
        return map_groups(
            self._distinct, self.part, self.order, kernel, keep_cols, added_schema
        )

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.part).orderBy(*self.order)

    @property
    def _slice_window(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(SLICE_COL)

    @property
    def _distinct(self) -> DataFrame:
        """The deduplicated DataFrame. Deduplication is deferred so filters and boundary row replication run first."""
        if not self.has_copies:
            return self.frame
        sort_key = struct(*self.order)
        is_first = ~lag(sort_key).over(self._window).eqNullSafe(sort_key)
        return (
            self.frame.withColumn("_is_first", is_first)
            .where("_is_first")
            .drop("_is_first")
        )

    def _moved_on(self, df: DataFrame) -> "Series":
        """Replace the DataFrame and drop the boundary flag: slices cannot be overlapped after a filter or shuffle."""
        return replace(self, frame=df.drop(IS_SLICE_END_COL) if self.is_sliced else df)

    def _scan_parts(self, scans: Mapping[str, Scan]) -> "Series":
        scanned_df = self._distinct.withColumns(
            {name: scan.within(self._window) for name, scan in scans.items()}
        )
        return replace(self._moved_on(scanned_df), has_copies=False)

    def _scan_overlapping(
        self, scans: Mapping[str, Scan], looks_ahead: bool
    ) -> "Series":
        """Evaluate lag or lead scans by replicating each boundary row into both adjacent slices.

        Only the copy in the same slice as the neighbour it reads is kept; the other is dropped after the scan.
        """
        is_boundary = col(IS_SLICE_END_COL)
        is_replica = col("_is_guest")
        replicated = self.with_columns(
            _is_guest=explode(
                when(is_boundary, lit([False, True])).otherwise(lit([False]))
            )
        )
        in_next_slice = is_boundary & (is_replica != looks_ahead)
        scanned = replicated.with_columns(
            **{SLICE_COL: col(SLICE_COL) + in_next_slice.cast("int")}
        )._scan_parts(scans)
        return replace(
            scanned, frame=scanned.frame.where(~is_replica).drop("_is_guest")
        )

    def _carries(self, scans: Mapping[str, Scan]) -> DataFrame:
        """Compute every scan's carry-in value for each slice."""
        skewed = self.cut_keys()
        if all(scan.heeds is not None for scan in scans.values()):
            df = skewed.frame.where(
                reduce(operator.or_, (scan.heeds for scan in scans.values()))
            )
        else:
            df = skewed._distinct
        sort_key = struct(*self.order)
        summaries = df.groupBy(SLICE_COL).agg(
            *(scan.summary(sort_key).alias(name) for name, scan in scans.items())
        )
        carry_exprs = (
            scan.carry(col(name), self._slice_window).alias(_carry_column_name(name))
            for name, scan in scans.items()
        )
        return self.slices.join(broadcast(summaries), SLICE_COL, "left").select(
            SLICE_COL, *carry_exprs
        )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
