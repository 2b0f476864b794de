"""Corpus table schemas, the table reader, and column expressions shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from roadbook.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full corpus table, which may have columns beyond those listed in `SCHEMAS`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def identity() -> Column:
    """Build the composite key ``identity``, which distinguishes documents even if ``doc_id`` is null or reused.

    It is never null, so it is safe to use as a join key. It sorts by ``doc_id``, with nulls last.
    """
    fields = (
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    return struct(*fields).alias("identity")


def pack_documents(docs: DataFrame, *keys: Column) -> DataFrame:
    """Select ``keys`` and pack each row into a ``document`` struct to avoid name collisions with temporary columns."""
    return docs.select(*keys, struct("*").alias("document"))


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def nested_literal(value: list | dict | int | float) -> Column:
    """Convert nested lists, dicts and numbers to a single literal of arrays, structs, doubles and 64-bit integers."""
    return expr(_to_sql_literal(value))


def _to_sql_literal(value: list | dict | int | float) -> str:
    if isinstance(value, list):
        return f"array({', '.join(map(_to_sql_literal, value))})"
    if isinstance(value, dict):
        fields = ", ".join(
            f"'{name}', {_to_sql_literal(field)}" for name, field in value.items()
        )
        return f"named_struct({fields})"
    if isinstance(value, float):
        return f"{value!r}D"
    return f"{value - 2**64 if value >= 2**63 else value}L"
