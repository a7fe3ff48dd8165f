"""Reference SQL definitions of the job outputs, used to validate them against a second engine.

Each ``sql/<name>.sql`` file in a job package holds one DuckDB query. It reads the input tables and
any other definitions declared as dependencies in its ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PACKAGES = ("tillcast.plans", "tillcast.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_definition(name: str) -> str:
    """Return the definition ``name`` as a single SQL statement over the input tables."""
    return with_definitions(_read_definition(name))


def with_definitions(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_dependencies(query: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for names in _USES_PATTERN.findall(query):
        for name in names.split(", "):
            sql = _read_definition(name)
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies


def _read_definition(name: str) -> str:
    for package in _PACKAGES:
        path = files(package) / "sql" / f"{name}.sql"
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"There is no SQL definition named {name}")
