"""Reference SQL queries for validating job output with DuckDB.

Each query is a file in the ``sql`` directory next to the job's code. Queries use
straightforward joins and favor readability over scalability. A ``-- uses:`` line declares
dependencies on other queries, which are included as CTEs.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"


def _text(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8").strip()
    raise KeyError(f"No SQL statement is named {name}.")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of query ``name`` in topological order."""
    dependencies: list[str] = []
    for line in _text(name).splitlines():
        if line.startswith(_USES_PREFIX):
            for dep in line.removeprefix(_USES_PREFIX).replace(",", " ").split():
                dependencies += [*_resolve_dependencies(dep), dep]
    return list(dict.fromkeys(dependencies))


def statement(name: str) -> str:
    """Build a self-contained DuckDB query over the raw tables."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_text(dep)}\n)" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_text(name)}\n)" if ctes else _text(name)
