"""Reference SQL of the queries, kept beside the query code as one .sql file per query.

Each file is DuckDB SQL over the landed tables registered as views under their table names. The
SQL states what a query returns in the most direct way (range joins, window functions, brute
force), independently of the Spark plan, and the test suite compares both on the same tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL text of one query."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
