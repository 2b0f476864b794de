"""Input size estimates and limits for tasks and broadcasts. These affect performance only, never results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, xxhash64
from pyspark.sql.types import NumericType

from roadbook.session import parallelism
from roadbook.workspace import materialize

# Session config: a key with at most this many rows is never worth splitting across tasks.
SMALL_KEY_SETTING = "spark.roadbook.smallKeyRows"
# Session config: the maximum measured size, in bytes, of a DataFrame to broadcast.
BROADCAST_SETTING = "spark.roadbook.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_DEFAULT_SMALL_KEY_ROWS = 200_000
_LARGE_KEY_ROWS = 2_000_000
_STORED_BYTES_PER_ROW = 32
_BROADCAST_THRESHOLD_MULTIPLIER = 2
# Below this size, compressed text is faster to parse than to shuffle.
_MIN_REPARTITION_BYTES = 2**18
# With this much input per core, there are enough file splits to keep all cores busy.
_MAX_REPARTITION_BYTES_PER_CORE = 2**23


def get_min_skew_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a key is never treated as skewed."""
    return int(spark.conf.get(SMALL_KEY_SETTING, str(_DEFAULT_SMALL_KEY_ROWS)))


def get_max_rows_per_task(spark: SparkSession, total_rows: float) -> int:
    """Return the largest single group that one task should process for an input of ``total_rows`` rows."""
    return int(
        max(
            get_min_skew_threshold(spark),
            min(total_rows / parallelism(spark), _LARGE_KEY_ROWS),
        )
    )


def can_broadcast_row_count(spark: SparkSession, n_rows: int) -> bool:
    """Return whether a narrow table of ``n_rows`` rows is small enough to broadcast."""
    return n_rows <= _BROADCAST_THRESHOLD_MULTIPLIER * get_min_skew_threshold(spark)


def can_broadcast_dataframe(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame of any row width is small enough to broadcast. Scans the data once."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = lit(8 * (len(df.columns) + 1))
    for field in df.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += coalesce(octet_length(df[field.name].cast("string")), lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses for join planning."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_below_skew_threshold(df: DataFrame) -> bool:
    """Return whether the estimated size of the entire DataFrame is within the minimum skew threshold."""
    return estimate_size_bytes(df) <= _STORED_BYTES_PER_ROW * get_min_skew_threshold(
        df.sparkSession
    )


def ready_to_sample(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that even sampling would compute in full. Skips small inputs, which are never sampled."""
    return df if is_below_skew_threshold(df) else materialize(df)


def hash_sample(
    df: DataFrame, identity: Sequence[Column | str], rate: float
) -> DataFrame:
    """Take a deterministic sample that includes all lower-rate samples. As a plain filter, it is pushed below aggregations."""
    return (
        df if rate >= 1 else df.where(xxhash64(*identity) < int((2 * rate - 1) * 2**63))
    )


def repartition_for_parsing(df: DataFrame, *identity: str) -> DataFrame:
    """Repartition before parsing, because text compresses so well that one file split can hold minutes of work.

    Large inputs already have enough splits and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or not _MIN_REPARTITION_BYTES
        < estimate_size_bytes(df)
        < cores * _MAX_REPARTITION_BYTES_PER_CORE
    ):
        return df
    return df.repartition(cores, *identity)
