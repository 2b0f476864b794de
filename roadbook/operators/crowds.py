"""Salted joins on a skewed ``bucket`` key.

Adaptive query execution (AQE) splits join partitions by input size. That misses hot map cells where every row has
many matches: the input is small but the output is large. Hot buckets are therefore salted to spread their join
across tasks. The salt is stored in the ``lane`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
)

from roadbook.operators.sizing import (
    can_broadcast_row_count,
    hash_sample,
    get_min_skew_threshold,
)
from roadbook.session import parallelism
from roadbook.workspace import materialize

_HOT_BUCKETS_PER_SMALL_KEY = 200
_SAMPLES_PER_HOT_BUCKET = 16


def find_hot_buckets(
    df: DataFrame, identity: Sequence[str], party: str | None = None
) -> DataFrame | None:
    """Return the hot buckets with their salt count ``n_lanes`` and most frequent party ``main_party``.

    All three are estimated from a sample and only affect how the work is partitioned. The result has a broadcast hint
    if it is small enough, and is None if there are no hot buckets.
    """
    spark = df.sparkSession
    hot_threshold = max(get_min_skew_threshold(spark) // _HOT_BUCKETS_PER_SMALL_KEY, 1)
    sample_rate = min(_SAMPLES_PER_HOT_BUCKET / hot_threshold, 1.0)
    n_salts = least(
        ceil(col("n_rows") / hot_threshold), lit(4 * parallelism(spark))
    ).cast("int")
    hot_buckets = materialize(
        hash_sample(df, identity, sample_rate)
        .groupBy("bucket", (col(party) if party else lit(0)).alias("party"))
        .count()
        .groupBy("bucket")
        .agg(
            (F.sum("count") / sample_rate).alias("n_rows"),
            max_by("party", "count").alias("main_party"),
        )
        .where(col("n_rows") > hot_threshold)
        .select("bucket", n_salts.alias("n_lanes"), "main_party")
    )
    if not (n_hot_buckets := hot_buckets.count()):
        return None
    return (
        broadcast(hot_buckets)
        if can_broadcast_row_count(spark, n_hot_buckets)
        else hot_buckets
    )


def hash_salt(*columns: str) -> Column:
    """Hash the columns to a salt for `salted_join`. Rows outside hot buckets always get salt 0."""
    return pmod(F.hash(*columns), coalesce("n_lanes", lit(1)))


def salts_from(min_salt: Column) -> Column:
    """Explode to one row per salt, starting at ``min_salt``, for `with_salt`."""
    return explode(sequence(min_salt, coalesce("n_lanes", lit(1)) - 1))


def with_salt(
    df: DataFrame, hot_buckets: DataFrame, salt: Column, how: str = "left"
) -> DataFrame:
    """Add the salt column ``lane``. An inner join keeps only the rows in hot buckets."""
    return df.join(hot_buckets, "bucket", how).select(*df.columns, salt.alias("lane"))


def repartition_by_salt(df: DataFrame) -> DataFrame:
    """Repartition by bucket and salt. The explicit partition count stops AQE from coalescing small partitions."""
    return df.repartition(parallelism(df.sparkSession), "bucket", "lane")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    hot_buckets: DataFrame | None,
    salt: Column,
    min_salt: Column,
) -> DataFrame:
    """Inner join on ``bucket``, with one ``salt`` per left row and right rows replicated from ``min_salt`` upward."""
    if hot_buckets is None:
        return left.join(right, "bucket")
    salted_left = with_salt(left, hot_buckets, salt)
    salted_right = with_salt(right, hot_buckets, salts_from(min_salt))
    return repartition_by_salt(salted_left).join(
        repartition_by_salt(salted_right), ["bucket", "lane"]
    )
