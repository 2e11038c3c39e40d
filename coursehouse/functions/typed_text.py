"""Parse CSV strings into typed values.

Spark's casts alone are both too lenient (``1e3``, ``2025-1-7``, ``12d``) and too strict
(``31.0`` is rejected as an int), so a regex validates the format and the cast checks the range.
"""

from __future__ import annotations

from coursehouse.functions.missing import null_if_missing

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_WHOLE_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.0++)?"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?"
_SCIENTIFIC_PATTERN = rf"{_NUMBER_PATTERN}(?:[eE]{_INTEGER_PATTERN})?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches the pattern, ignoring surrounding spaces."""
    return rf"({text} RLIKE r'\A *+{pattern} *+\z')"


def _is_safe_to_cast(text: str) -> str:
    """Check that a string starts and ends with a digit and has no decimal point.

    An integer cast alone validates such strings correctly. This fast path covers nearly all
    values and is much cheaper than a regex match.
    """
    digit_checks = [
        f"{expr} >= '0' AND {expr} < ':'" for expr in (text, f"substring({text}, -1)")
    ]
    return f"({' AND '.join(digit_checks)} AND NOT contains({text}, '.'))"


def is_number(text: str) -> str:
    """Check for ASCII digits with an optional sign and an optional fractional part."""
    return _matches(text, _NUMBER_PATTERN)


def is_bigint(text: str) -> str:
    """Check for a signed 64-bit integer written without a decimal point."""
    return f"({_matches(text, _INTEGER_PATTERN)} AND try_cast({text} AS bigint) IS NOT NULL)"


def parse_as(text: str, data_type: str, exponent: bool = False) -> str:
    """Parse a string as SQL type ``data_type``. Missing or invalid values become null.

    Integer types accept whole numbers only. Monetary values round to cents, half away from zero.
    With ``exponent``, doubles also accept scientific notation such as ``1.5E-7``.
    """
    if data_type == "string":
        return null_if_missing(text, data_type)
    if data_type in ("int", "bigint"):
        digits = f"""CASE
            WHEN {_is_safe_to_cast(text)} THEN {text}
            WHEN {_matches(text, _WHOLE_NUMBER_PATTERN)} THEN substring_index({text}, '.', 1)
        END"""
        return f"try_cast({digits} AS {data_type})"
    value = f"try_cast({text} AS {data_type})"
    if data_type == "date":
        return f"IF({_matches(text, _DATE_PATTERN)}, {value}, NULL)"
    if data_type == "double":
        is_valid_format = _matches(
            text, _SCIENTIFIC_PATTERN if exponent else _NUMBER_PATTERN
        )
        return f"IF({is_valid_format} AND abs({value}) < double('Infinity'), {value}, NULL)"
    if data_type.startswith("decimal"):
        return f"IF({is_number(text)}, {value}, NULL)"
    raise ValueError(f"Text can't be read as {data_type}.")
