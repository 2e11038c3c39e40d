"""Cross-check setup for queries with DuckDB reference SQL, and a test of the statement lookup."""

from __future__ import annotations

from pathlib import Path

import pytest

from coursehouse.crosscheck import statement
from coursehouse.insights import queries as insights
from coursehouse.plans import queries as plans
from coursehouse.quality import queries as quality
from coursehouse.reports import queries as reports
from tests.helpers import assert_matches_sql

QUERIES = {
    path.stem: getattr(module, path.stem)
    for module in (reports, quality, insights, plans)
    for path in sorted(Path(module.__file__).parent.glob("sql/*.sql"))
    if hasattr(module, path.stem)
}

# Queries that return rows or take a different code path on empty input.
NONEMPTY_ON_EMPTY_INPUT = [
    "dashboard_table",
    "dashboard_table_exact",
    "silver_fill_report",
    "implausible_values",
    "bronze_students",
    "silver_append_new_keys",
    "silver_all_or_nothing_load",
    "export_gold_csv",
    "delivery_to_export",
    "run_status",
    "course_bundles",
]


def test_unknown_statement_raises_key_error():
    with pytest.raises(KeyError, match="no_such_report"):
        statement("no_such_report")
