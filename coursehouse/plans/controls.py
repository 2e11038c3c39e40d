"""Control totals for reconciling copies of a gold table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from coursehouse.concurrency import map_concurrently
from coursehouse.functions.literals import labels
from coursehouse.functions.money import TOTAL_TYPE
from coursehouse.operators.frames import create_inline_df, union_by_name, summarize
from coursehouse.plans.export import EXPORTED, read_export
from coursehouse.plans.outcomes import Outcome, outcomes_to_df
from coursehouse.storage.lakehouse import GOLD, Lakehouse

_CONTROL_METRICS = ("row_count", "control_total", "text_chars")
_SCHEMA = f"table_name string, row_count bigint, control_total {TOTAL_TYPE}, text_chars bigint"


def compute_table_controls(lake: Lakehouse, outcomes: Sequence[Outcome]) -> DataFrame:
    """Return a gold job's outcomes with control metrics for each table's current contents.

    ``control_total`` is the sum of the report's control column and ``text_chars`` is the total
    length of all string values. The metrics are null if the table does not exist.
    """
    tables = [lake.table(GOLD, outcome.table_name) for outcome in outcomes]
    table_dfs = {table.name: table.read_shown() for table in tables if table.exists}
    return _with_control_metrics(lake, outcomes, table_dfs)


def compute_export_controls(
    lake: Lakehouse, folder: str, outcomes: Sequence[Outcome]
) -> DataFrame:
    """Read back each exported CSV and add its ``header`` and control metrics to the outcomes."""
    table_names = [
        outcome.table_name for outcome in outcomes if outcome.status == EXPORTED
    ]
    export_dfs = dict(
        map_concurrently(
            lake.spark,
            table_names,
            lambda name: (name, read_export(lake, folder, name)),
        )
    )
    headers = [(name, ",".join(df.columns)) for name, df in export_dfs.items()]
    return _with_control_metrics(lake, outcomes, export_dfs).join(
        create_inline_df(lake.spark, headers, "table_name string, header string"),
        "table_name",
        "left",
    )


def _with_control_metrics(
    lake: Lakehouse, outcomes: Sequence[Outcome], table_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    def compute_row_metrics(name: str, df: DataFrame) -> DataFrame:
        control_expr = lake.table(GOLD, name).notes.get("control", 0)
        string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
        length_expr = " + ".join(
            ["0L", *(f"coalesce(length({column}), 0)" for column in string_cols)]
        )
        return df.selectExpr(
            *labels(table_name=name),
            "1L AS row_count",
            f"CAST({control_expr} AS {TOTAL_TYPE}) AS control_total",
            f"{length_expr} AS text_chars",
        )

    zero_metrics = create_inline_df(
        lake.spark, [(name, 0, 0, 0) for name in table_dfs], _SCHEMA
    )
    row_metrics = union_by_name(
        [
            zero_metrics,
            *(compute_row_metrics(name, df) for name, df in table_dfs.items()),
        ]
    )
    table_metrics = summarize(
        row_metrics,
        "table_name",
        **{metric: f"sum({metric})" for metric in _CONTROL_METRICS},
    )
    return (
        outcomes_to_df(lake.spark, outcomes)
        .drop("row_count")
        .join(table_metrics, "table_name", "left")
    )
