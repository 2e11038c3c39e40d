"""Format internal constants, such as defaults and entity names, as Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable


def literal(value: str | int) -> str:
    """Format a string or integer as a SQL literal."""
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    return str(value)


def literal_list(values: Iterable[str | int]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def labels(**values: str | int) -> list[str]:
    """Build aliased literal columns for ``selectExpr``."""
    return [f"{literal(value)} AS {name}" for name, value in values.items()]
