"""Data quality checks for values that pass through silver unchanged but distort the reports."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import DataFrame

from coursehouse.entities import (
    ACTIVITY,
    COURSES,
    ENROLLMENTS,
    INSTRUCTORS,
    PAYMENTS,
    STUDENTS,
    Entity,
)
from coursehouse.functions.literals import labels, literal
from coursehouse.operators.cleaning import deduplicate_by_id, missing_as_null
from coursehouse.operators.frames import union_by_name, summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.sources.silver import Silver

# Inclusive range of plausible values for each measure.
PLAUSIBLE_RANGES = {
    STUDENTS: {"age": (1, 120)},
    INSTRUCTORS: {"rating": (1, 5)},
    COURSES: {"duration_hours": (0, 1_000), "price": (0, 100_000)},
    ENROLLMENTS: {"progress_percent": (0, 100)},
    ACTIVITY: {
        "video_watched_min": (0, 720),
        "quiz_score": (0, 100),
        "assignment_score": (0, 100),
    },
}

# Low-cardinality string columns that reports group or filter by.
CATEGORY_COLUMNS = {
    STUDENTS: ["gender", "country", "subscription_type"],
    INSTRUCTORS: ["expertise_area"],
    COURSES: ["category", "difficulty_level"],
    ENROLLMENTS: ["status"],
    PAYMENTS: ["currency", "status"],
}


def out_of_range(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count out-of-range values per measure and compute the mean with and without them.

    Rows are deduplicated first. Missing values are excluded so that their zero defaults
    aren't flagged.
    """
    return union_by_name(
        _range_metrics(raw_tables[entity], entity) for entity in PLAUSIBLE_RANGES
    )


def inconsistent_categories(silver: Silver) -> DataFrame:
    """Find category values that are variants of a more frequent spelling.

    Variants differ only in ASCII case or surrounding whitespace. Reports compare strings
    exactly, so a payment marked ``Completed`` is excluded from completed revenue.
    """
    values = union_by_name(
        silver.of(entity)
        .unpivot([], columns, "column_name", "spelling")
        .selectExpr(*labels(entity=entity.name), "*")
        for entity, columns in CATEGORY_COLUMNS.items()
    )
    trim_expr = r"btrim(spelling, ' \t\r\n')"
    normalize_expr = f"translate({trim_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    spelling_counts = summarize(
        values.filter("spelling IS NOT NULL"), *values.columns, row_count="count(*)"
    ).selectExpr("*", f"{normalize_expr} AS folded")
    group_keys = ["entity", "column_name", "folded"]
    most_frequent = summarize(
        spelling_counts,
        *group_keys,
        usual="min_by(spelling, struct(-row_count, spelling))",
    )
    return (
        join_dimension(spelling_counts, most_frequent, group_keys)
        .filter("spelling != usual")
        .selectExpr(
            "entity", "column_name", "spelling", "usual AS usual_spelling", "row_count"
        )
    )


def _range_metrics(df: DataFrame, entity: Entity) -> DataFrame:
    metric_structs = ", ".join(f"""named_struct(
            'column_name', {literal(column)},
            'value_count', count({column}),
            'too_low', count_if({column} < {low}),
            'too_high', count_if({column} > {high}),
            'mean_recorded', avg(double({column})),
            'mean_plausible', avg(double({column})) FILTER (WHERE {column} BETWEEN {low} AND {high})
        )""" for column, (low, high) in PLAUSIBLE_RANGES[entity].items())
    deduplicated = missing_as_null(deduplicate_by_id(df, entity), entity)
    metrics = summarize(deduplicated, figures=f"array({metric_structs})")
    return metrics.selectExpr(*labels(entity=entity.name), "inline(figures)")
