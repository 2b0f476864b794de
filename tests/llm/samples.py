"""Helpers for building small synthetic corpora."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from roadbook.llm.corpus import SCHEMAS
from roadbook.sources.tables import table_path
from roadbook.sql_files import load_sql
from tests.helpers import make_table

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "identity",
        "document",
        "fingerprint",
        "keeper",
        "count",
        "words",
        "spans",
        "terms",
        "origin",
        "epoch",
        "rank",
    ),
    *(
        "key",
        "n_tokens",
        "score",
        "toxic",
        "post",
        "parent",
        "page",
        "digest",
        "dims",
        "block",
        "_salt",
        "_stretch",
    ),
)
INSULTS = ("numbskull", "dunderhead", "nincompoop", "badehead")


def table(spark, name: str, rows: list[tuple]) -> DataFrame:
    """Build a corpus table from values for its leading columns, adding extra columns to test name collisions."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
    df = make_table(spark, SCHEMAS[name], [dict(zip(columns, row)) for row in rows])
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES if name not in columns}
    )


def prose(seed: int, n_words: int, vocabulary: int = 400) -> str:
    """Generate deterministic synthetic text of ``n_words`` words."""
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu za ne ki lo ru".split()
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return " ".join(
        syllables[n % 20] + syllables[n // 20 % 20] + "n" * (n // 400) for n in word_ids
    )


def rant(seed: int, n_words: int) -> str:
    """Generate toxic text by replacing every thirteenth word of `prose` with an insult."""
    words = prose(seed, n_words).split()
    return " ".join(
        INSULTS[(seed + i) % 4] if i % 13 == 0 else word for i, word in enumerate(words)
    )


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    """Run the named DuckDB reference query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
            )
        return pa.table(connection.sql(load_sql(query_name)))
