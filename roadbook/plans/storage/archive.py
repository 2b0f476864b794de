"""Tiered storage: each table has a live tier and an archive for old dates, both date-partitioned plain Parquet."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from roadbook.functions.times import utc_date
from roadbook.jobs import job
from roadbook.plans.storage.registration import ensure_default_database
from roadbook.records import RECORD_TYPES
from roadbook.sinks.catalog import (
    create_database,
    drop_partitions,
    quote_identifier,
    register_external_table,
)
from roadbook.sinks.tables import (
    build_date_partitioned_writer,
    list_complete_versions,
    write_version,
)
from roadbook.sources.tables import SCHEMAS, stream_table
from roadbook.streaming.runtime import LiveTable, for_each_batch, run_streams
from roadbook.workspace import exists, glob_paths, move, new_run_path

TIERS = ("live", "archive")
FIRST_LIVE_DATE = date(2024, 5, 27)


def archive_tables(
    spark: SparkSession,
    data_dir: str,
    root: str,
    database: str,
    cutoff: date,
    names: Sequence[str] = tuple(RECORD_TYPES),
) -> DataFrame:
    """Load new files into ``root/live``, archive the partitions before ``cutoff``, and summarise both tiers.

    The tiers are registered as ``<table>_live`` and ``<table>_archive``. Rows with a null event time stay live.
    The job is safe to interrupt and rerun, including with a later cutoff. Files in ``data_dir`` are never modified.
    """
    create_database(spark, database)
    run_streams(
        _load_by_date(stream_table(spark, data_dir, name), root, name) for name in names
    )
    for name in names:
        archive_old_partitions(spark, root, database, name, cutoff)
    return reduce(
        DataFrame.union,
        (
            _summarise_tier(spark, database, name, tier)
            for name in names
            for tier in TIERS
        ),
    )


def archive_old_partitions(
    spark: SparkSession, root: str, database: str, name: str, cutoff: date
) -> None:
    """Move a table's partitions before ``cutoff`` to its archive and sync the catalog with both tiers.

    Files are renamed, not rewritten, so the cost is independent of file size and each is always in exactly one tier.
    """
    for partition in glob_paths(spark, f"{root}/live/{name}", "event_date=*"):
        if _is_before(partition, cutoff):
            _move_partition(spark, partition, f"{root}/archive/{name}")
    schema = f"{SCHEMAS[name]}, event_date date"
    live_table, _ = (
        register_external_table(
            spark,
            database,
            f"{name}_{tier}",
            f"{root}/{tier}/{name}",
            schema,
            "event_date",
        )
        for tier in TIERS
    )
    partition_specs = (
        partition
        for (partition,) in spark.sql(f"SHOW PARTITIONS {live_table}").collect()
    )
    drop_partitions(
        spark,
        live_table,
        "event_date",
        (
            _extract_partition_date(spec)
            for spec in partition_specs
            if _is_before(spec, cutoff)
        ),
    )


def _load_by_date(df: DataFrame, root: str, name: str) -> LiveTable:
    """Stream into the live tier. Each micro-batch is fully staged first, so a retry only moves the remaining files."""
    spark = df.sparkSession
    staging_dir = f"{root}/loading/{name}"
    table = f"{root}/live/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not list_complete_versions(spark, staging_dir, batch_id):
            write_version(
                build_date_partitioned_writer(batch_df), staging_dir, batch_id
            )
        for partition in glob_paths(
            spark,
            list_complete_versions(spark, staging_dir, batch_id)[batch_id],
            "event_date=*",
        ):
            _move_partition(spark, partition, table)

    dated_df = df.withColumn("event_date", utc_date("event_time"))
    return LiveTable(
        for_each_batch(dated_df, process_batch, staging_dir),
        lambda: spark.read.schema(dated_df.schema).parquet(table),
    )


def _move_partition(spark: SparkSession, partition: str, table: str) -> None:
    target = f"{table}/event_date={_extract_partition_date(partition)}"
    if not exists(spark, target):
        move(spark, partition, target)
        return
    for file in glob_paths(spark, partition, "*.parquet"):
        move(spark, file, f"{target}/{file.rpartition('/')[2]}")


def _extract_partition_date(partition: str) -> str:
    return partition.rpartition("=")[2]


def _is_before(partition: str, cutoff: date) -> bool:
    """Check whether a partition's date is before ``cutoff``, comparing ISO dates lexicographically.

    Years beyond 9999 (leading plus sign) and the null partition (leading underscore) never match.
    """
    return "-" <= _extract_partition_date(partition) < cutoff.isoformat()


def _summarise_tier(
    spark: SparkSession, database: str, name: str, tier: str
) -> DataFrame:
    labels = lit(name).alias("table_name"), lit(tier).alias("tier")
    by_date = spark.table(quote_identifier(database, f"{name}_{tier}")).groupBy(
        *labels, "event_date"
    )
    return by_date.agg(
        count("*").alias("n_rows"),
        count_distinct("device_id").alias("n_devices"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


@job
def stored_tables_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move old partitions of the stored tables to archive tables and summarise each tier."""
    root = new_run_path(spark, "tiers")
    return archive_tables(
        spark, data_dir, root, ensure_default_database(spark, root), FIRST_LIVE_DATE
    )
