"""Register the stored table directories as external tables in a single database."""

import hashlib
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from roadbook.jobs import job
from roadbook.records import TELEMETRY_RECORD_TYPES
from roadbook.sinks.catalog import (
    create_database,
    quote_identifier,
    register_external_table,
)
from roadbook.sources.tables import table_path
from roadbook.workspace import get_shared_root


def ensure_default_database(spark: SparkSession, folder: str) -> str:
    """Create the default database for ``folder`` if missing and return its name. Each folder has its own database."""
    database = f"telemetry_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
    create_database(spark, database, location=f"{get_shared_root(spark)}/{database}.db")
    return database


def register_tables(
    spark: SparkSession, database: str, paths: Mapping[str, str]
) -> None:
    """Register each path under its table name. Registration is idempotent."""
    create_database(spark, database)
    for table, path in paths.items():
        register_external_table(spark, database, table, path)


def describe_tables(
    spark: SparkSession, database: str, tables: Sequence[str]
) -> DataFrame:
    """Return one row per registered column, with its table's row count as queried through the catalog."""

    def describe_table(table: str) -> DataFrame:
        df = spark.table(quote_identifier(database, table))
        columns = (
            struct(*map(lit, (table, name, column_no, dtype)))
            for column_no, (name, dtype) in enumerate(df.dtypes, 1)
        )
        return df.groupBy().count().select(inline(array(*columns)), "count")

    descriptions = reduce(DataFrame.union, map(describe_table, tables))
    return descriptions.toDF(
        "table_name", "column_name", "column_no", "data_type", "n_rows"
    )


@job
def catalog_register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five telemetry tables in the catalog and return their columns and row counts."""
    paths = {
        record_type.name: table_path(data_dir, record_type.name)
        for record_type in TELEMETRY_RECORD_TYPES
    }
    database = ensure_default_database(spark, data_dir)
    register_tables(spark, database, paths)
    return describe_tables(spark, database, list(paths))
