"""Sessionization without sorting all rows of a key."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from roadbook.functions.times import micros, micros_between, slot


def merge_spans(
    spans: DataFrame, key: str, max_gap: timedelta, *agg_exprs: Column
) -> DataFrame:
    """Merge each key's ``start_time`` to ``end_time`` intervals that are at most ``max_gap`` apart.

    ``agg_exprs`` are applied twice, so each must be aliased to its input column and be re-aggregatable, like a sum.

    Intervals that start in the same time bucket of length ``max_gap`` always merge. Pre-aggregating them leaves one
    row per key and bucket, so the window size is bounded by the time range rather than the row count.
    """
    agg_exprs = (
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        *agg_exprs,
    )
    window = Window.partitionBy(key).orderBy("_slot")
    prev_max_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(key, slot("start_time", max_gap).alias("_slot"))
        .agg(*agg_exprs)
        .withColumn(
            "_is_apart", micros_between(prev_max_end, "start_time") > micros(max_gap)
        )
        .withColumn("_session_no", count_if("_is_apart").over(window))
        .groupBy(key, "_session_no")
        .agg(*agg_exprs)
        .drop("_session_no")
    )
