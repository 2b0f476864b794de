"""Batch rows into numbered, fixed-size JSON arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    count,
    lit,
    sort_array,
    struct,
    to_json,
)

from roadbook.functions.json_text import ISO_TIMESTAMP_OPTIONS
from roadbook.functions.values import finite, floor_div
from roadbook.operators.numbering import with_row_index


def row_to_json(df: DataFrame) -> Column:
    """Serialize a row as a JSON object with ISO-8601 timestamps. JSON has no NaN or infinity, so these become null."""
    fields = (
        finite(name).alias(name) if dtype == "double" else name
        for name, dtype in df.dtypes
    )
    return to_json(
        struct(*fields), {**ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
    )


def in_order(value_col: str, position_col: str) -> Column:
    """Aggregate the values of one batch into an array, ordered by position."""
    return sort_array(collect_list(struct(position_col, value_col)))[value_col]


def collect_json_array(record_col: str, position_col: str) -> Column:
    """Aggregate the JSON objects of one batch into a JSON array, ordered by position."""
    return concat(
        lit("["), array_join(in_order(record_col, position_col), ","), lit("]")
    )


def build_json_batches(df: DataFrame, batch_size: int) -> DataFrame:
    """Return ``batch_no`` (from 0), ``n_records`` and ``payload`` for each batch. Only the last may be partial."""
    return (
        with_row_index(df.select(row_to_json(df).alias("record")), "place")
        .groupBy(floor_div("place", batch_size).alias("batch_no"))
        .agg(
            count("*").cast("int").alias("n_records"),
            collect_json_array("record", "place").alias("payload"),
        )
    )
