"""Exact monetary sums. Currencies are not converted because the data has no exchange rates."""

from __future__ import annotations

TOTAL_TYPE = "decimal(38,2)"

# The status must match exactly, including case and whitespace.
IS_COMPLETED = "status = 'completed'"


def money_sum(amount: str = "amount") -> str:
    """The sum of ``decimal(18,2)`` amounts as ``decimal(38,2)``.

    Spark adds ten digits for a sum; widening first leaves room for any number of rows.
    """
    return f"sum(CAST({amount} AS decimal(28,2)))"
