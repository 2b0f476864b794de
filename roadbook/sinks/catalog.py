"""Register external tables so that analysts can query Parquet directories by name."""

import warnings
from collections.abc import Iterable

from pyspark.sql import SparkSession

from roadbook.workspace import exists, qualify_path


class TemporaryCatalogWarning(UserWarning):
    """The session uses an in-memory catalog that is lost when the process exits."""


def quote_identifier(*name_parts: str) -> str:
    """Quote and escape a database or table name for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name_parts)


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, in the warehouse directory unless ``location`` is given.

    Warns if the catalog is not persistent.
    """
    has_metastore = spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
    if (
        not has_metastore
        and spark.conf.get(f"spark.sql.catalog.{spark.catalog.currentCatalog()}")
        == "builtin"
    ):
        message = "the catalog will not outlive this process; set spark.sql.catalogImplementation=hive and a metastore"
        warnings.warn(message, TemporaryCatalogWarning, stacklevel=2)
    location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} {location_clause}"
    )


def register_external_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema: str = "",
    partition_column: str = "",
) -> str:
    """Register a Parquet directory as an external table and return its fully qualified name.

    The schema and partitioning are inferred from the files, and are only required if the directory may be empty.
    Dropping the table does not delete the files. An existing table is refreshed to pick up new files and partitions;
    ``ValueError`` is raised if it points to a different location.
    """
    full_name = quote_identifier(database, table)
    if spark.catalog.tableExists(full_name):
        metadata = _get_table_metadata(spark, full_name)
        if "Location" not in metadata or qualify_path(
            spark, metadata["Location"]
        ) != qualify_path(spark, path):
            raise ValueError(f"{full_name} exists already and is not the folder {path}")
        spark.catalog.refreshTable(full_name)
    else:
        schema_clause = schema and f"({schema})"
        partition_clause = (
            partition_column
            and f"PARTITIONED BY ({quote_identifier(partition_column)})"
        )
        location = _quote_literal(qualify_path(spark, path))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full_name} {schema_clause} USING parquet {partition_clause} LOCATION {location}"
        )
    if "# Partition Information" in _get_table_metadata(spark, full_name) and exists(
        spark, path
    ):
        spark.catalog.recoverPartitions(full_name)
    return full_name


def drop_partitions(
    spark: SparkSession, full_name: str, column: str, values: Iterable[str]
) -> None:
    """Drop partitions from an external table without deleting any data files."""
    if partitions := ", ".join(
        f"PARTITION ({quote_identifier(column)} = {_quote_literal(value)})"
        for value in values
    ):
        spark.sql(f"ALTER TABLE {full_name} DROP IF EXISTS {partitions}")


def _get_table_metadata(spark: SparkSession, full_name: str) -> dict[str, str]:
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").collect()
    }


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
