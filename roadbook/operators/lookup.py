"""Lookup joins for DataFrames with wide rows or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, pmod, xxhash64

from roadbook.operators.sizing import can_broadcast_dataframe
from roadbook.session import parallelism
from roadbook.workspace import materialize


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Return the equivalent of ``df.join(lookup_df, keys, how)`` for an inner, left, semi or anti join.

    The lookup table is materialized and, if small enough, broadcast to avoid shuffling ``df``. Otherwise both
    sides are shuffled, and any ``spread_by`` columns are hashed into a salt that distributes each key across all
    tasks. Lookup rows are replicated only for salts that occur with their key, so rare keys add no overhead.
    """
    lookup_df = materialize(lookup_df)
    if can_broadcast_dataframe(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    if not spread_by:
        return df.join(lookup_df, list(keys), how)
    salted_df = materialize(
        df.withColumn("_salt", pmod(xxhash64(*spread_by), parallelism(df.sparkSession)))
    )
    salted_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")
