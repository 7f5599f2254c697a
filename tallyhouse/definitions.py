"""Reference SQL definitions of the queries, in the DuckDB dialect.

Definitions live in each package's ``sql`` directory, next to the Spark code. They favour clarity
over scalability, and the tests validate the Spark jobs against them. A file can declare
dependencies on other definitions in a ``-- uses:`` line and then query them as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_SQL_FILES)


def get_sql_definition(name: str) -> str:
    """Return the definition ``name`` as a self-contained statement over the source tables."""
    return inline_dependencies(_read_sql(name))


def inline_dependencies(statement: str) -> str:
    """Prepend the definitions that ``statement`` depends on as CTEs."""
    dependencies = _resolve_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            sql = _read_sql(name)
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
