"""Consecutive row numbering without shuffling the input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
)

from roadbook.workspace import materialize

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


def with_row_index(df: DataFrame, index_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add a zero-based ``index_col`` in the current row order, per ``by`` key (non-null and low-cardinality).

    The index is the row's position in its partition plus the row count of the preceding partitions. Positions
    are materialized first, so a task retry cannot change a row's index.
    """
    row_id = monotonically_increasing_id()
    if by:
        df = df.withColumn("_row", row_id).sortWithinPartitions(*by, "_row")
    with_ids = materialize(df.withColumn("_row", row_id)).withColumn(
        "_task", shiftright("_row", _ROW_BITS)
    )
    # One row per partition and key, regardless of the input size.
    partition_stats = (
        with_ids.groupBy(*by, "_task")
        .agg(count("*").alias("n"), F.min("_row").alias("first"))
        .coalesce(1)
    )
    n_preceding = F.sum("n").over(Window.partitionBy(*by).orderBy("_task")) - col("n")
    offsets = partition_stats.select(
        *by, "_task", (n_preceding - col("first")).alias("_shift")
    )
    indexed_df = with_ids.join(broadcast(offsets), [*by, "_task"]).withColumn(
        index_col, col("_row") + col("_shift")
    )
    return indexed_df.drop("_row", "_task", "_shift")
