"""Record deduplication. In the stored tables, rows with the same ``id`` are exact duplicates."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from roadbook.functions.values import all_not_null
from roadbook.operators.lookup import lookup_join
from roadbook.operators.series import Series
from roadbook.workspace import materialize


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``id`` and the given columns, dropping duplicates and records with a null id.

    ``distinct`` is a hash aggregation that drops duplicates before the shuffle; ``dropDuplicates(["id"])`` would
    fall back to a sort aggregation whenever a string column is involved.
    """
    return records.where(all_not_null("id")).select("id", *columns).distinct()


def deduplicate_wide_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Like `deduplicate_records`, but for large values: find duplicate ids first and deduplicate only their rows."""
    df = records.where(all_not_null("id")).select("id", *columns)
    duplicate_ids = materialize(
        df.groupBy("id").count().where(col("count") > 1).select("id")
    )
    duplicates = lookup_join(df, duplicate_ids, ["id"], "semi")
    return lookup_join(df, duplicate_ids, ["id"], "anti").union(
        duplicates.dropDuplicates(["id"])
    )


def build_device_series(records: DataFrame, *columns: Column | str) -> Series:
    """Build a deduplicated per-device series of the given columns, ordered by time and id. Null keys are dropped."""
    key_cols = ("device_id", "event_time", "id")
    valid_records = records.where(all_not_null(*key_cols)).select(*key_cols, *columns)
    return Series.of(
        valid_records, ["device_id"], ["event_time", "id"], has_copies=True
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key in the given order. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [column for column in df.columns if column not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order, *value_cols)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)


def deduplicate_within_batches(
    df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Keep one row per key in each Arrow batch, without a shuffle. ``keys`` defaults to all columns.

    Streaming ``dropDuplicates`` shuffles first, so all duplicates of an endlessly resent record would go to one
    task. This adds the map-side deduplication that it lacks.
    """
    keys = list(keys or df.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)
