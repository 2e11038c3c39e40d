"""SQL expressions for detecting and filling missing values."""

from __future__ import annotations

from coursehouse.functions.literals import literal, literal_list

# Strings that represent null in an extract. Matching is exact: case-sensitive, with no trimming.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_null_marker(text: str) -> str:
    """Check whether a string is a null marker. Evaluates to null for null input."""
    return f"({text} IN ({literal_list(NULL_MARKERS)}))"


def is_present(text: str) -> str:
    """Check that a string is neither null nor a null marker. Never evaluates to null."""
    return f"coalesce(NOT {is_null_marker(text)}, false)"


def null_if_missing(value: str, data_type: str) -> str:
    """Convert null markers in strings and NaN in doubles to null."""
    if data_type == "string":
        return f"IF({is_null_marker(value)}, NULL, {value})"
    if data_type == "double":
        return f"IF(isnan({value}), NULL, {value})"
    return value


def default_if_missing(value: str, data_type: str, default: str | int | None) -> str:
    """Replace a missing value with ``default``, cast to ``data_type``."""
    normalized = null_if_missing(value, data_type)
    if default is None:
        return normalized
    return f"coalesce({normalized}, CAST({literal(default)} AS {data_type}))"
