"""Reference SQL definitions of the queries, used to test the Spark jobs.

Each package keeps its definitions in ``sql/<name>.sql``, in DuckDB's dialect. A definition refers
to the raw tables and other definitions by name, and favours readability over performance.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_definitions() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _find_dependencies(statement: str) -> list[str]:
    return [
        name
        for name in _RELATION_PATTERN.findall(statement)
        if name in _load_definitions()
    ]


def list_definition_names() -> list[str]:
    return list(_load_definitions())


def prepend_definitions(statement: str) -> str:
    """Make ``statement`` self-contained by prepending its transitive dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = _find_dependencies(statement)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _find_dependencies(_load_definitions()[name])
            pending += dependencies[name]
    if not dependencies:
        return statement
    sorted_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{name} AS (\n{_load_definitions()[name]})" for name in sorted_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def definition(name: str) -> str:
    """Return a query's self-contained SQL, which depends only on the raw tables."""
    return prepend_definitions(_load_definitions()[name])
