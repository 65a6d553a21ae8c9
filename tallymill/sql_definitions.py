"""Reference DuckDB SQL that defines each query's expected result and is not optimized for scale.

A query's reference SQL is `sql/NAME.sql` in the query's own package. It reads the input tables by name and may use the
shared CTEs in `tallymill/sql`, such as `merged`. The tests validate each query against its reference SQL.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def _statement_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def has_sql(query: Callable) -> bool:
    """Return whether the query has reference SQL. Samples, sketches and fitted models cannot be specified in SQL."""
    return _statement_path(query).exists()


def load_sql(query: Callable) -> str:
    """Load the query's reference SQL, including the shared CTEs it needs to run."""
    return with_shared_ctes(_statement_path(query).read_text())


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement references, directly or transitively."""
    shared_sql = {path.stem: path.read_text() for path in _SHARED_SQL_DIR.glob("*.sql")}
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if token in shared_sql and token not in ctes:
                collect_ctes(shared_sql[token])
                ctes[token] = f"{token} AS (\n{shared_sql[token]})"

    collect_ctes(statement)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )
