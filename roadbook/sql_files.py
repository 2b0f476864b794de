"""Load the DuckDB reference queries, which are stored next to the jobs and define their expected output.

A file can use ``$name`` to include the common table expressions (CTEs) in ``name.sql``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def sql_paths() -> dict[str, Path]:
    """Return the path of every ``.sql`` file in the package, keyed by file stem."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql(name: str) -> str:
    """Load the named SQL statement with its shared CTEs expanded."""
    return expand_shared_ctes(sql_paths()[name].read_text(encoding="utf-8"))


def expand_shared_ctes(statement: str) -> str:
    """Replace each ``$name`` placeholder in a statement with the corresponding shared CTEs."""
    template = Template(statement)
    return template.safe_substitute(
        {name: load_sql(name) for name in template.get_identifiers()}
    ).strip()
