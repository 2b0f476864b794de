"""Per-key prefix sums and maxima that scale to heavily skewed keys.

Each key's rows are split into buckets by a coarse version of their sort key, such as the leading bits of a hash. Each
bucket is a separate window partition, so only one aggregate per bucket has to be combined in a single task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, zeroifnull

from roadbook.operators.lookup import lookup_join
from roadbook.session import parallelism

_MIN_BUCKET_BITS = 10


def choose_bucket_bits(spark: SparkSession) -> int:
    """Return the number of leading hash bits that gives each task several buckets, even if all rows share a key."""
    return max(parallelism(spark).bit_length() + 2, _MIN_BUCKET_BITS)


def with_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    bucket_expr: Column,
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add the sum of each of ``values`` over the preceding rows with the same key, or 0 for the first row.

    ``bucket_expr`` must be non-decreasing in ``order``. Null keys are treated like any other key. ``df`` is read twice.
    """
    return _scan(
        df,
        keys,
        bucket_expr,
        order,
        values,
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )


def with_exclusive_prefix_maxima(
    df: DataFrame,
    keys: Sequence[str],
    bucket_expr: Column,
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Like `with_exclusive_prefix_sums`, but add the maximum preceding value, or null if there is none."""
    return _scan(df, keys, bucket_expr, order, values, F.max, greatest)


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    bucket_expr: Column,
    order: Sequence[Column | str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    bucketed = df.withColumn("_stretch", struct(*keys, bucket_expr.alias("_no")))
    bucket_totals = bucketed.groupBy("_stretch").agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )

    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    key_window = preceding_rows.partitionBy(
        *(f"_stretch.{key}" for key in keys)
    ).orderBy("_stretch._no")
    bucket_prefixes = bucket_totals.select(
        "_stretch",
        *(aggregate(name).over(key_window).alias(f"_{name}") for name in values),
    )
    prefix_columns = bucket_prefixes.columns[1:]

    bucket_window = preceding_rows.partitionBy("_stretch").orderBy(*order)
    local_prefixes = bucketed.withColumns(
        {name: aggregate(value).over(bucket_window) for name, value in values.items()}
    )
    joined = lookup_join(
        local_prefixes,
        bucket_prefixes.dropna(how="all", subset=prefix_columns),
        ["_stretch"],
        "left",
    )
    combined = joined.withColumns(
        {name: combine(col(f"_{name}"), col(name)) for name in values}
    )
    return combined.drop("_stretch", *prefix_columns)
