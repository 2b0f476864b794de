"""Compact the small files appended by a stream into a few large files per date partition."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadbook.functions.times import utc_date
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.records import GPS, RecordType
from roadbook.sinks.tables import build_date_partitioned_writer, read_parquet_if_exists
from roadbook.sources.tables import read_table
from roadbook.workspace import new_run_path


def compact_by_date(
    records: DataFrame, folder: str, dates: Sequence[date] | None = None
) -> None:
    """Append deduplicated records to a Parquet table partitioned by ``event_date``, optionally only for ``dates``.

    Records are immutable, so only those missing from the table are written. This makes reruns idempotent, even after
    an interruption or with the table itself as input, and readers never see a missing or duplicated partition.
    """
    date_filter = lit(True) if dates is None else col("event_date").isin(*dates)
    incoming = (
        records.where(all_not_null("id"))
        .withColumn("event_date", utc_date("event_time"))
        .where(date_filter)
    )
    existing = read_parquet_if_exists(
        records.sparkSession, "id string, event_date date", folder
    ).where(date_filter)
    # Use a left outer join because the optimizer would push an anti join below the deduplication.
    joined = incoming.dropDuplicates(["id"]).join(
        existing.select("id", lit(True).alias("is_stored")), "id", "left"
    )
    build_date_partitioned_writer(
        joined.where(col("is_stored").isNull()).drop("is_stored")
    ).parquet(folder, "append")


def read_compacted(
    spark: SparkSession, folder: str, record_type: RecordType
) -> DataFrame:
    """Read the compacted table. Filters on ``event_date`` use partition pruning."""
    return read_parquet_if_exists(
        spark, f"{record_type.schema}, event_date date", folder
    )


@job
def gps_compact_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the GPS fixes into date partitions, dropping duplicates and blank rows."""
    folder = new_run_path(spark, "gps-by-date")
    compact_by_date(read_table(spark, data_dir, GPS.name), folder)
    return read_compacted(spark, folder, GPS)
