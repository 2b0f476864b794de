"""Data quality profiling for the stored tables."""

import operator
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    isnull,
    least,
    lit,
    octet_length,
    sha2,
    stack,
    unhex,
    unix_micros,
    when,
)

from roadbook.jobs import job
from roadbook.records import RECORD_TYPES
from roadbook.sources.tables import read_table

_DIGEST_LENGTH = 64


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's null and exact distinct counts, with its table's blank and duplicate row counts.

    Duplicates are detected by SHA-256 row hash to avoid shuffling full rows. Each column is read twice, for the hash
    and with the other columns of its data type, so that a task holds either hashes or values of a single type.
    """
    column_metadata = []
    row_hashes = []
    unpivoted_by_type = defaultdict(list)
    for table_no, (name, df) in enumerate(tables.items()):
        normalised = df.select(
            *(
                _to_comparison_key(column, dtype).alias(column)
                for column, dtype in df.dtypes
            )
        )
        row_hashes.append(
            normalised.select(
                lit(table_no).alias("table_no"), _hash_row(normalised).alias("value")
            )
        )
        for dtype in sorted({dtype for _, dtype in normalised.dtypes}):
            unpivoted_by_type[dtype].append(
                _unpivot_columns(
                    normalised, dtype, first_column_no=len(column_metadata)
                )
            )
        for column in df.columns:
            column_metadata.append(
                {
                    "table_no": table_no,
                    "column_no": len(column_metadata),
                    "table_name": name,
                    "column_name": column,
                }
            )

    value_counts = reduce(
        DataFrame.unionByName,
        (_count_values(dfs, "column_no") for dfs in unpivoted_by_type.values()),
    )
    column_stats = _summarise_value_counts(value_counts, "column_no").drop("n_rows")
    n_distinct_rows = col("n_distinct") + least("n_null", lit(1))
    table_stats = _summarise_value_counts(
        _count_values(row_hashes, "table_no"), "table_no"
    ).select(
        "table_no",
        "n_rows",
        col("n_null").alias("n_blank_rows"),
        (col("n_rows") - n_distinct_rows).alias("n_repeats"),
    )
    # The stats have one row per table or column, so they are safe to broadcast. Empty tables have none and get zeros.
    return (
        table_stats.sparkSession.createDataFrame(pa.Table.from_pylist(column_metadata))
        .join(broadcast(table_stats), "table_no", "left")
        .join(broadcast(column_stats), "column_no", "left")
        .drop("table_no", "column_no")
        .fillna(0)
    )


def _count_values(dfs: Iterable[DataFrame], key: str) -> DataFrame:
    """Return one row per key and distinct ``value``, with its ``count`` and an ``is_null`` flag."""
    counts = reduce(DataFrame.unionByName, dfs).groupBy(key, "value").count()
    return counts.select(key, "count", isnull("value").alias("is_null"))


def _summarise_value_counts(value_counts: DataFrame, key: str) -> DataFrame:
    """Return the row, null and distinct value counts for each key."""
    is_null = col("is_null")
    return value_counts.groupBy(key).agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(is_null, col("count")).otherwise(0)).alias("n_null"),
        count_if(~is_null).alias("n_distinct"),
    )


def _unpivot_columns(df: DataFrame, dtype: str, first_column_no: int) -> DataFrame:
    """Unpivot the columns of type ``dtype`` into rows of ``column_no`` and ``value``."""
    indexed_dtypes = enumerate(df.dtypes, first_column_no)
    pairs = [
        (lit(column_no), col(column))
        for column_no, (column, column_dtype) in indexed_dtypes
        if column_dtype == dtype
    ]
    return df.select(
        stack(lit(len(pairs)), *chain.from_iterable(pairs)).alias("column_no", "value")
    )


def _hash_row(df: DataFrame) -> Column:
    """Return the row's SHA-256, or null for an all-null row. Strings are length-prefixed to avoid ambiguity."""
    fields = []
    for column, dtype in df.dtypes:
        if dtype == "string":
            fields += [coalesce(octet_length(column), lit(-1)), col(column)]
        else:
            # Adding zero turns -0.0 into 0.0.
            fields.append(coalesce((col(column) + 0).cast("string"), lit("")))
    return when(~_all_null(df.columns), unhex(sha2(concat_ws(",", *fields), 256)))


def _to_comparison_key(column: str, dtype: str) -> Column:
    """Return a compact, equality-preserving key. Long strings, such as snapshots, are replaced by their SHA-256."""
    if dtype == "double":
        return col(column)
    if dtype in ("int", "bigint", "timestamp"):
        return (
            unix_micros(column) if dtype == "timestamp" else col(column).cast("bigint")
        )
    text = col(column).cast("string")
    return when(octet_length(text) >= _DIGEST_LENGTH, sha2(text, 256)).otherwise(text)


def _all_null(columns: Iterable[str]) -> Column:
    return reduce(operator.and_, map(isnull, columns))


@job
def stored_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the six stored tables for blank rows, duplicates, and all-null or constant columns."""
    return profile_tables(
        {name: read_table(spark, data_dir, name) for name in RECORD_TYPES}
    )
