"""Data quality checks for delivered CSV files, run before or alongside a load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.entities import ENTITIES
from coursehouse.functions.csv_fields import unquote_field
from coursehouse.functions.literals import literal, literal_list
from coursehouse.functions.missing import is_null_marker, is_present, null_if_missing
from coursehouse.functions.typed_text import is_bigint, is_number, parse_as
from coursehouse.operators.frames import with_columns_evaluated_once, summarize
from coursehouse.sources.deliveries import Delivery

_EXTRA_COLUMNS = "filter(header, name -> NOT array_contains(declared, name))"


def check_folders(files_df: DataFrame) -> DataFrame:
    """Classify each folder's entity files as ``missing``, ``drifted``, ``empty`` or ``ok``.

    ``files_df`` comes from ``describe_files``, so no data lines need to be parsed.
    """
    file_metadata_df = files_df.selectExpr(
        r"regexp_replace(file_path, r'/[^/]*+\z', '') AS folder",
        "entity",
        f"""named_struct(
            'data_lines', data_lines,
            'absent', array_except(declared, header),
            'extra', {_EXTRA_COLUMNS}
        ) AS file""",
    )
    # A folder has at most one file per entity, so these maps hold six entries or fewer.
    folders_df = summarize(
        file_metadata_df,
        "folder",
        files="map_from_entries(collect_list(struct(entity, file)))",
    )
    expected_entities = literal_list(entity.name for entity in ENTITIES)
    return (
        folders_df.selectExpr("*", f"explode(array({expected_entities})) AS entity")
        .selectExpr("folder", "entity", "try_element_at(files, entity) AS file")
        .selectExpr(
            "folder",
            "entity",
            """CASE
                WHEN file IS NULL THEN 'missing'
                WHEN size(file.absent) + size(file.extra) > 0 THEN 'drifted'
                WHEN file.data_lines = 0 THEN 'empty'
                ELSE 'ok'
            END AS status""",
            "file.data_lines",
            "array_join(file.absent, ',') AS missing_columns",
            "array_join(file.extra, ',') AS extra_columns",
        )
    )


def line_findings(delivery: Delivery) -> DataFrame:
    """Return every malformed line, unparseable value and missing id, with the offending text."""
    raw_value_expr = "IF(problem = 'missing_id', NULL, text) AS raw_value"
    return _invalid_cells(delivery).selectExpr(
        "line_id", "column_name", "file_path", "problem", raw_value_expr
    )


def file_verdicts(delivery: Delivery) -> DataFrame:
    """Return each file's ``data_lines`` and ``status``: its most severe error or ``committed``."""
    errors_df = summarize(
        _invalid_cells(delivery),
        "file_path",
        malformed="bool_or(defect IS NOT NULL)",
        unreadable="bool_or(problem = 'unreadable')",
        null_id="bool_or(problem = 'missing_id')",
    )
    return delivery.files.join(errors_df, "file_path", "left").selectExpr(
        "file_path",
        f"""CASE
            WHEN size({_EXTRA_COLUMNS}) > 0 THEN 'unknown_column'
            WHEN malformed THEN 'malformed'
            WHEN unreadable THEN 'unreadable'
            WHEN null_id THEN 'null_id'
            ELSE 'committed'
        END AS status""",
        "data_lines",
    )


def marker_counts(delivery: Delivery) -> DataFrame:
    """Count the occurrences of each null marker in each declared column."""
    markers_df = delivery.cells().filter(f"defect IS NULL AND {is_null_marker('text')}")
    tokens_df = markers_df.withColumnRenamed("text", "token")
    return summarize(tokens_df, "entity", "column_name", "token", cell_count="count(*)")


def inferred_types(delivery: Delivery) -> DataFrame:
    """Infer each file's column types, ignoring the declared schema.

    Inference uses all well-formed lines. As in DataFrame libraries without nullable integers,
    a single missing value promotes an integer column to ``double``.
    """
    values_df = (
        delivery.records()
        .filter("defect IS NULL")
        .selectExpr("file_path", "posexplode(fields) AS (place, field)")
        .selectExpr("file_path", "place", f"{unquote_field('field')} AS text")
        .selectExpr(
            "file_path", "place", f"{null_if_missing('text', 'string')} AS value"
        )
    )
    profiles_df = summarize(
        values_df,
        "file_path",
        "place",
        fields="count(*)",
        present="count(value)",
        not_bigints=f"count_if(NOT {is_bigint('value')})",
        not_numbers=f"count_if(NOT {is_number('value')})",
    )
    headers_df = delivery.files.selectExpr(
        "*", "explode(array_distinct(header)) AS column_name"
    )
    columns_df = headers_df.selectExpr(
        "file_path",
        "column_name",
        "int(array_position(header, column_name)) - 1 AS place",
    )
    # Every line has a first field, so a file's largest per-column count is its well-formed line count.
    line_count_expr = "coalesce(max(fields) OVER (PARTITION BY file_path), 0)"
    return (
        columns_df.join(profiles_df, ["file_path", "place"], "left")
        .selectExpr(
            "*", f"{line_count_expr} AS lines", "coalesce(present, 0) AS value_count"
        )
        .selectExpr(
            "file_path",
            "column_name",
            "place + 1 AS position",
            """CASE
                WHEN lines = 0 OR not_numbers > 0 THEN 'string'
                WHEN value_count = lines AND not_bigints = 0 THEN 'bigint'
                ELSE 'double'
            END AS inferred_type""",
            "value_count",
            "lines - value_count AS missing_count",
        )
    )


def _invalid_cells(delivery: Delivery) -> DataFrame:
    """Return the cells that fail schema validation, with the reason in ``problem``."""
    data_types = {
        data_type for entity in ENTITIES for data_type in entity.types.values()
    } - {"string"}
    parse_failure_cases = " ".join(
        f"WHEN {literal(data_type)} THEN {parse_as('text', data_type)} IS NULL"
        for data_type in sorted(data_types)
    )
    problem_expr = f"""CASE
        WHEN defect IS NOT NULL THEN defect
        WHEN NOT {is_present("text")} THEN IF(slot = 0, 'missing_id', NULL)
        WHEN CASE kind {parse_failure_cases} END THEN 'unreadable'
    END"""
    return with_columns_evaluated_once(delivery.cells(), problem=problem_expr).filter(
        "problem IS NOT NULL"
    )
