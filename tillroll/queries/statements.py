"""Reference implementations of the queries in DuckDB SQL, written for clarity and small tables, not for speed.

A file in ``sql/`` can reference other files there as tables by declaring them in a ``-- uses:`` line.
"""

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all SQL statements, including shared intermediate stages."""
    return {file.name.removesuffix(".sql") for file in _SQL_FOLDER.iterdir()}


def load_statement(name: str) -> str:
    """Load a statement and its dependencies as a single runnable query over the shop tables."""
    return expand_dependencies(_read_sql(name))


def expand_dependencies(sql: str) -> str:
    """Prepend the transitive dependencies of ``sql`` as materialized CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_sql(name)})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_read_sql(name)), name)
        )
    )
