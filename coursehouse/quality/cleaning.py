"""Audit silver cleaning: which raw rows are dropped and which values are filled with defaults."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from coursehouse.entities import Entity
from coursehouse.functions.literals import labels, literal, literal_list
from coursehouse.operators.cleaning import (
    deduplicate_by_id,
    missing_as_null,
    with_defaults,
)
from coursehouse.operators.frames import union_by_name, summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.sources.history import ARRIVAL_TYPES
from coursehouse.workspace import materialize

# Salting for skewed ids: target rows per salt bucket, and maximum buckets per id.
ROWS_PER_PART = 10_000
MAX_PARTS = 100_000


def discarded_rows(raw_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return the raw rows that silver drops, one per ``src_seq``, with their reason and values.

    The reason is ``null_id``, ``copy`` (an exact duplicate of the retained row), ``resend``
    (the same values sent later) or ``correction`` (an update that is never applied).

    Duplicate ids are rare, so they are identified first using only the id columns. Their rows
    are grouped to count exact duplicates, then compared with the retained row for each id.
    Skewed ids are salted, and the retained row is replicated to every salt bucket.
    """
    flagged_ids_df = materialize(_null_or_duplicate_ids(raw_dfs), "contested-ids")
    flagged_df = union_by_name(
        _null_or_duplicate_id_rows(df, entity, flagged_ids_df)
        for entity, df in raw_dfs.items()
    )
    counts_df = materialize(
        summarize(flagged_df, *flagged_df.columns, copies="count(*)"), "arrivals"
    )
    retained_df = counts_df.filter("is_kept").selectExpr(
        "entity",
        "row_id",
        "explode(sequence(0, parts - 1)) AS part",
        "texts AS kept_texts",
    )
    dropped_df = counts_df.filter("copies > 1 OR NOT is_kept").selectExpr(
        "*", "pmod(hash(src_seq), parts) AS part"
    )
    column_name_cases = " ".join(
        f"WHEN {literal(entity.name)} THEN array({literal_list(entity.columns)})"
        for entity in raw_dfs
    )
    changed_columns_expr = (
        "filter(names, (name, place) -> NOT texts[place] <=> kept_texts[place])"
    )
    return (
        join_dimension(dropped_df, retained_df, ["entity", "row_id", "part"], "left")
        .selectExpr("*", f"CASE entity {column_name_cases} END AS names")
        .selectExpr(
            "entity",
            "src_seq",
            "row_id",
            """CASE
                WHEN row_id IS NULL THEN 'null_id'
                WHEN is_kept THEN 'copy'
                WHEN texts = kept_texts THEN 'resend'
                ELSE 'correction'
            END AS reason""",
            f"IF(reason = 'correction', array_join({changed_columns_expr}, ','), NULL) AS changed_columns",
            "copies - int(is_kept) AS row_count",
            "map_from_arrays(names, texts) AS row_values",
        )
    )


def fill_report(raw_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Report how many retained rows receive each column's default, and the effect on its mean."""
    return union_by_name(_fill_metrics(df, entity) for entity, df in raw_dfs.items())


def outdated_statuses(raw_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count the ids whose status in silver differs from their latest raw status.

    Silver keeps the first row per id, so a payment loaded as pending never counts as revenue.
    """
    statuses_df = union_by_name(
        summarize(
            with_defaults(
                df.filter(f"{entity.key} IS NOT NULL"), entity, ARRIVAL_TYPES
            ),
            entity.key,
            stored_status="min_by(status, src_seq)",
            latest_status="max_by(status, src_seq)",
            days="datediff(max_by(extract_date, src_seq), min_by(extract_date, src_seq))",
        ).selectExpr(
            *labels(entity=entity.name), "stored_status", "latest_status", "days"
        )
        for entity, df in raw_dfs.items()
        if "status" in entity.types
    )
    return summarize(
        statuses_df.filter("NOT stored_status <=> latest_status"),
        "entity",
        "stored_status",
        "latest_status",
        row_count="count(*)",
        avg_days_later="avg(days)",
    )


def _null_or_duplicate_ids(raw_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Find null or duplicate ids, with their first ``src_seq`` and salt count (``parts``)."""
    ids_df = union_by_name(
        df.selectExpr(*labels(entity=entity.name), f"{entity.key} AS row_id", "src_seq")
        for entity, df in raw_dfs.items()
    )
    counts_df = summarize(
        ids_df, "entity", "row_id", arrivals="count(*)", first_seq="min(src_seq)"
    )
    return counts_df.filter("arrivals > 1 OR row_id IS NULL").selectExpr(
        "entity",
        "row_id",
        "first_seq",
        f"int(least(ceil(arrivals / {ROWS_PER_PART}), {MAX_PARTS})) AS parts",
    )


def _null_or_duplicate_id_rows(
    rows: DataFrame, entity: Entity, flagged_ids_df: DataFrame
) -> DataFrame:
    """Select rows with flagged ids, packing values into ``texts`` so entities share a schema."""
    entity_ids_df = flagged_ids_df.filter(f"entity = {literal(entity.name)}")
    matched_df = join_dimension(
        rows, entity_ids_df.withColumnRenamed("row_id", entity.key), entity.key
    )
    # Adding zero normalizes -0.0 to 0.0, so the two still compare equal as strings.
    string_exprs = ", ".join(
        f"string({name} + 0)" if data_type == "double" else f"string({name})"
        for name, data_type in entity.types.items()
    )
    return missing_as_null(
        matched_df, entity, ["entity", "src_seq", "first_seq", "parts"]
    ).selectExpr(
        "entity",
        "src_seq",
        "parts",
        f"{entity.key} AS row_id",
        f"{entity.key} IS NOT NULL AND src_seq = first_seq AS is_kept",
        f"array({string_exprs}) AS texts",
    )


def _fill_metrics(rows: DataFrame, entity: Entity) -> DataFrame:
    def build_metrics_expr(column: str) -> str:
        is_numeric = entity.types[column] != "string"
        sum_expr = (
            f"double(coalesce(sum({column}), 0))" if is_numeric else "double(NULL)"
        )
        return f"""named_struct(
            'column_name', {literal(column)},
            'total_rows', count(*),
            'filled_rows', count(*) - count({column}),
            'mean_before', try_divide({sum_expr}, count({column})),
            'mean_after', try_divide({sum_expr}, count(*))
        )"""

    deduped_df = missing_as_null(deduplicate_by_id(rows, entity), entity)
    metrics_df = summarize(
        deduped_df,
        figures=f"array({', '.join(map(build_metrics_expr, entity.defaults))})",
    )
    return metrics_df.selectExpr(*labels(entity=entity.name), "inline(figures)")
