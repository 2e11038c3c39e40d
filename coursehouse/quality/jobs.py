"""Run suites of data quality checks and write their findings to the ``quality`` namespace."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from coursehouse.concurrency import map_concurrently
from coursehouse.entities import PAYMENTS
from coursehouse.functions.literals import labels
from coursehouse.operators.frames import create_inline_df, union_by_name, summarize
from coursehouse.plans.outcomes import Outcome, run_table_task
from coursehouse.quality import cleaning, deliveries, references, revenue, values
from coursehouse.sources.deliveries import Delivery
from coursehouse.sources.history import read_all_history
from coursehouse.sources.silver import Silver
from coursehouse.storage.lakehouse import BRONZE, QUALITY, SILVER, Lakehouse


def check_delivery(lake: Lakehouse, delivery: Delivery) -> list[Outcome]:
    """Check a delivery's folders, headers, lines and values, and store the findings."""
    return _store(
        lake,
        {
            "delivery_check": deliveries.check_folders(delivery.files),
            "line_findings": deliveries.line_findings(delivery),
            "marker_counts": deliveries.marker_counts(delivery),
            "inferred_types": deliveries.inferred_types(delivery),
        },
    )


def drift_warnings(lake: Lakehouse, delivery: Delivery) -> DataFrame:
    """Report schema drift in a newly loaded delivery, with affected row counts per column."""
    extra_columns_expr = (
        "explode(map_keys(map_filter(extra_fields, (name, text) -> text IS NOT NULL)))"
    )
    schema = "file_path string, column_name string, layer string"
    lineage_dfs = [create_inline_df(lake.spark, [], schema)]
    for entity in delivery.entities:
        bronze_df = lake.table(BRONZE, entity.raw_name).read()
        lineage_dfs += [
            bronze_df.selectExpr("file_path", f"{extra_columns_expr} AS column_name"),
            bronze_df.selectExpr("file_path", *labels(layer=BRONZE)),
            lake.table(SILVER, entity.name)
            .read()
            .selectExpr("file_path", *labels(layer=SILVER)),
        ]
    lineage_df = union_by_name(lineage_dfs, fill_gaps=True)
    join_keys = ["file_path", "column_name"]
    layer_count_exprs = {
        f"{layer}_rows": f"count_if(layer = '{layer}')" for layer in (BRONZE, SILVER)
    }
    row_counts_df = summarize(
        lineage_df.filter("layer IS NOT NULL"), "file_path", **layer_count_exprs
    )
    value_counts_df = summarize(
        lineage_df.filter("layer IS NULL"), *join_keys, values_kept="count(*)"
    )
    return (
        delivery.drifted_columns()
        .join(row_counts_df, "file_path", "left")
        .join(value_counts_df, join_keys, "left")
        .select(*join_keys, "drift", "bronze_rows", "values_kept", "silver_rows")
        .fillna(0)
    )


def audit_history(lake: Lakehouse, folder: str) -> list[Outcome]:
    """Store an audit of what silver and gold change or drop from the raw history in ``folder``."""
    raw_dfs = read_all_history(lake.spark, folder)
    silver = Silver.from_history(lake.spark, folder)
    return _store(
        lake,
        {
            "discarded_rows": cleaning.discarded_rows(raw_dfs),
            "fill_report": cleaning.fill_report(raw_dfs),
            "outdated_statuses": cleaning.outdated_statuses(raw_dfs),
            "out_of_range": values.out_of_range(raw_dfs),
            "stray_spellings": values.inconsistent_categories(silver),
            "broken_references": references.broken_references(raw_dfs),
            "revenue_bridge": revenue.revenue_bridge(raw_dfs[PAYMENTS], silver.courses),
            "seat_mismatches": revenue.seat_mismatches(silver),
            "inflation_factors": revenue.inflation_factors(silver),
        },
    )


def _store(lake: Lakehouse, findings: Mapping[str, DataFrame]) -> list[Outcome]:
    def store(name: str) -> Outcome:
        return Outcome(
            QUALITY, name, "stored", lake.table(QUALITY, name).replace(findings[name])
        )

    return map_concurrently(
        lake.spark,
        findings,
        lambda name: run_table_task(lambda: store(name), QUALITY, name),
    )
