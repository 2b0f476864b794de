"""Exact order statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from roadbook.operators.scans import (
    held,
    aggregate_over_key,
    previous,
    running_count,
    running_sum,
)
from roadbook.operators.series import Series
from roadbook.operators.sizing import ready_to_sample


def min_median_max(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return ``n``, ``least``, ``median`` and ``greatest`` of a non-null column for each group.

    The built-in median buffers a group's values in one task's memory; this uses cumulative value counts instead.
    """
    value_counts = ready_to_sample(
        df.groupBy(*by, value_col).agg(count("*").alias("_n"))
    )
    cumulative_counts = (
        Series.of(value_counts, by, [value_col])
        .scan(_up_to=running_sum("_n"), _all=aggregate_over_key(F.sum, "_n"))
        .rows
    )
    midpoint = col("_all") / 2
    is_median = (col("_up_to") >= midpoint) & (col("_up_to") - col("_n") <= midpoint)
    return cumulative_counts.groupBy(*by).agg(
        F.sum("_n").alias("n"),
        F.min(value_col).alias("least"),
        avg(when(is_median, col(value_col))).alias("median"),
        F.max(value_col).alias("greatest"),
    )


def with_rank(
    df: DataFrame, by: Sequence[str], score_col: str, identity: str, name: str
) -> DataFrame:
    """Add column ``name`` with each row's rank in its group by descending score. Ties behave as in SQL ``RANK``."""
    scored_df = ready_to_sample(df.withColumn("_descending", -col(score_col)))
    series = Series.of(scored_df, by, ["_descending", identity])
    numbered = series.scan(_place=running_count(), _above=previous(score_col))
    is_new_score = ~col(score_col).eqNullSafe(col("_above"))
    return numbered.scan(**{name: held(when(is_new_score, col("_place")))}).rows.select(
        *df.columns, name
    )
