"""Temporal joins that avoid generating row pairs by unioning both sides into one series and scanning it."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, unix_micros, when

from roadbook.functions.times import micros
from roadbook.functions.values import floor_div
from roadbook.operators.scans import held, running_count, running_max
from roadbook.operators.series import Series

_IS_LEFT_ROW = "_is_row"


def asof_join(
    df: DataFrame,
    readings: DataFrame,
    by: Sequence[str],
    time_col: str,
    identity: Sequence[str] = (),
    has_copies: bool = False,
) -> DataFrame:
    """Add to each row the latest non-null value, at or before ``time_col``, of every value column in ``readings``.

    ``by`` and ``time_col`` must uniquely identify a reading and, together with ``identity``, a row of ``df``. Set
    ``has_copies`` to allow duplicates: rows are then deduplicated, and timestamp ties resolve to the greatest value.
    Put values that must come from the same reading into one struct.
    """
    value_cols = [
        column for column in readings.columns if column not in (*by, time_col)
    ]
    order_cols = [
        time_col,
        _IS_LEFT_ROW,
        *identity,
        *(value_cols if has_copies else ()),
    ]
    series = Series.of(
        _union_rows_and_readings(df, readings), by, order_cols, has_copies
    )
    scanned = series.scan(
        **{f"_held_{column}": held(column) for column in value_cols}
    ).rows
    return scanned.where(_IS_LEFT_ROW).select(
        *df.columns, *(col(f"_held_{column}").alias(column) for column in value_cols)
    )


def with_trailing_window_summary(
    df: DataFrame,
    readings: DataFrame,
    by: Sequence[str],
    time_col: str,
    identity: str,
    duration: timedelta,
) -> DataFrame:
    """For each row, aggregate the readings with the same key over the trailing ``duration`` ending at its timestamp.

    Adds ``n_readings`` and the maximum of every column found only in ``readings``. Both sides must have
    the ``identity`` column.

    With time split into slots of ``duration``, each window is a prefix of one slot plus a suffix of the previous
    slot. One forward and one backward running aggregate per slot therefore cover all windows.
    """
    value_cols = [column for column in readings.columns if column not in df.columns]
    time_micros = unix_micros(time_col)
    window_start = when(col(_IS_LEFT_ROW), time_micros - micros(duration)).otherwise(
        time_micros
    )
    forward, backward = (
        struct(
            lit(sign).alias("_direction"),
            floor_div(scan_time, micros(duration)).alias("_slot"),
            (scan_time * sign).alias("_at"),
        )
        for sign, scan_time in ((1, time_micros), (-1, window_start))
    )
    bidirectional = _union_rows_and_readings(df, readings).select(
        "*", inline(array(forward, backward))
    )
    series = Series.of(
        bidirectional, [*by, "_direction", "_slot"], ["_at", _IS_LEFT_ROW, identity]
    )
    scanned = series.scan(
        _n=running_count(~col(_IS_LEFT_ROW)),
        **{f"_max_{column}": running_max(column) for column in value_cols},
    )
    return (
        scanned.rows.where(_IS_LEFT_ROW)
        .groupBy(*df.columns)
        .agg(
            F.sum("_n").alias("n_readings"),
            *(F.max(f"_max_{column}").alias(column) for column in value_cols),
        )
    )


def _union_rows_and_readings(df: DataFrame, readings: DataFrame) -> DataFrame:
    return df.withColumn(_IS_LEFT_ROW, lit(True)).unionByName(
        readings.withColumn(_IS_LEFT_ROW, lit(False)), allowMissingColumns=True
    )
