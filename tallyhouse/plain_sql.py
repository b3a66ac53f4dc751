"""Reference implementations of the queries, in DuckDB SQL.

The SQL files live in a ``sql`` folder next to each query's code and favor readability over performance.
The tests compare the Spark jobs against them. A statement references staged tables and other statements by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Return the named statement as a runnable query, including its dependencies."""
    return with_dependency_ctes(f"SELECT * FROM {name}")


def with_dependency_ctes(query: str) -> str:
    """Prepend every statement that a SELECT depends on as a common table expression (CTE)."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_SQL_FILES[name].read_text()})"
        for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\n{query}"


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of a statement's direct and transitive dependencies, in topological order."""
    direct_deps = [
        dep
        for dep in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement)
        if dep in _SQL_FILES
    ]
    return list(
        dict.fromkeys(
            name
            for dep in direct_deps
            for name in (*_resolve_dependencies(_SQL_FILES[dep].read_text()), dep)
        )
    )
