"""Read deliveries: CSV files from multiple sites, with per-file headers and one record per line."""

from __future__ import annotations

import copy
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from coursehouse.entities import ENTITIES, Entity, describe_schema_drift
from coursehouse.functions.csv_fields import parse_header, split_fields, unquote_field
from coursehouse.functions.literals import literal, literal_list
from coursehouse.functions.typed_text import parse_as
from coursehouse.operators.dedup import row_number_by_key
from coursehouse.operators.frames import with_columns_evaluated_once, summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.workspace import materialize, materialize_with_metrics

# The two sort orders for deduplicating delivered rows that share an id.
LINE_ORDER = ("line_id",)
FILE_ORDER = ("header_line_id", "line_id")

ORIGIN_COLUMNS = ("file_path", "line_id")

# Maximum column names per drift type in a drift message; ``drifted_columns`` has the full list.
NAMES_PER_MESSAGE = 20


def describe_files(
    lines_df: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return one row of metadata per delivered file for the given entities.

    The columns are ``file_path``, ``entity``, ``header_line_id``, ``data_lines``, and the
    arrays ``header`` and ``declared``.
    """
    entity_cases = " ".join(
        f"WHEN {_is_file_of(e)} THEN {literal(e.name)}" for e in entities
    )
    column_cases = " ".join(
        f"WHEN {_is_file_of(entity)} THEN array({literal_list(entity.columns)})"
        for entity in entities
    )
    files_df = summarize(
        _lines_of(lines_df, entities),
        "file_path",
        header_line_id="min(line_id)",
        first_line="min_by(line_text, line_id)",
        filled_lines="count_if(line_text != '')",
    )
    return files_df.selectExpr(
        "file_path",
        f"CASE {entity_cases} END AS entity",
        "header_line_id",
        "filled_lines - IF(first_line != '', 1, 0) AS data_lines",
        f"{parse_header('first_line')} AS header",
        f"CASE {column_cases} END AS declared",
    )


class Delivery:
    """A batch of delivered CSV lines, each parsed using the header of its source file.

    Construction scans the lines once and materializes the headers. Their measured size
    determines whether they are joined to the lines with a broadcast or a shuffle join.
    ``entities`` holds the requested entities that have at least one file.
    If line ids restart with each delivery, later deliveries need a higher ``number``.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        entities: Sequence[Entity] = ENTITIES,
        number: int = 1,
    ):
        self._lines = lines_df
        self._wanted = entities
        self._number = number
        self._parsed: DataFrame | None = None
        index_expr = "int(array_position(header, name)) - 1"
        undeclared_expr = "array_except(header, declared)"
        layouts_df = describe_files(lines_df, entities).selectExpr(
            "*",
            "size(header) AS width",
            f"transform(declared, name -> {index_expr}) AS positions",
            f"transform({undeclared_expr}, name -> (name, {index_expr} AS place)) AS extras",
        )
        self.files, metrics = materialize_with_metrics(
            layouts_df, "headers", names="collect_set(entity)"
        )
        self.entities = [
            entity for entity in entities if entity.name in metrics["names"]
        ]

    def parsed_once(self) -> Delivery:
        """Return a pre-parsed version of this delivery for jobs that load multiple entities.

        Lines are split into fields eagerly and materialized, partitioned so that each table
        load reads only its own records.
        """
        if self._parsed is not None or len(self.entities) <= 1:
            return self
        records_df = self.records().selectExpr(
            "* EXCEPT (line_text)", "IF(defect IS NULL, NULL, line_text) AS line_text"
        )
        parsed_delivery = copy.copy(self)
        parsed_delivery._parsed = materialize(
            records_df, "records", ["entity", "defect"]
        )
        return parsed_delivery

    def drifted_columns(self) -> DataFrame:
        """Return one row per file and ``column_name`` whose ``drift`` is ``absent`` or ``extra``."""
        drift_exprs = {
            "absent": "array_except(declared, header)",
            "extra": "extras.name",
        }
        array_exprs = (
            f"transform({names_expr}, name -> (name AS column_name, '{drift_type}' AS drift))"
            for drift_type, names_expr in drift_exprs.items()
        )
        return self.files.selectExpr(
            "entity", "file_path", f"inline({' || '.join(array_exprs)})"
        )

    def drift(self) -> dict[Entity, str | None]:
        """Return a schema drift message for each entity, or ``None`` where there is no drift."""
        drift_rows = (
            self.drifted_columns()
            .drop("file_path")
            .distinct()
            .selectExpr(
                "*", f"{row_number_by_key('entity, drift', ['column_name'])} AS place"
            )
            .filter(f"place <= {NAMES_PER_MESSAGE}")
            .collect()
        )
        drift_cols = {
            entity.name: {"absent": [], "extra": []} for entity in self.entities
        }
        for row in sorted(drift_rows):
            drift_cols[row.entity][row.drift].append(row.column_name)
        return {
            entity: describe_schema_drift(**drift_cols[entity.name])
            for entity in self.entities
        }

    def records(self, entities: Sequence[Entity] | None = None) -> DataFrame:
        """Return each data line with its still-quoted ``fields`` and, if malformed, ``defect``."""
        if self._parsed is not None:
            entity_names = literal_list(
                entity.name for entity in entities or self._wanted
            )
            return self._parsed.filter(f"entity IN ({entity_names})")
        layouts_df = self.files.drop("header", "declared", "data_lines")
        non_empty_df = _lines_of(self._lines, entities or self._wanted).filter(
            "line_text != ''"
        )
        data_df = join_dimension(non_empty_df, layouts_df, "file_path").filter(
            "line_id > header_line_id"
        )
        return with_columns_evaluated_once(
            data_df, fields=split_fields("line_text")
        ).selectExpr(
            "*",
            """CASE
                WHEN fields IS NULL THEN 'broken_quoting'
                WHEN size(fields) > width THEN 'too_many_fields'
            END AS defect""",
        )

    def malformed_lines(self) -> DataFrame:
        """Return the records that cannot be parsed into rows."""
        return self.records().filter("defect IS NOT NULL")

    def rows(self, entity: Entity) -> DataFrame:
        """Return one typed row per well-formed line of the entity.

        Rows include the lineage columns ``line_id``, ``file_path`` and ``header_line_id``.
        Absent, missing and unparseable values are null; no defaults are applied. ``extra_fields``
        maps undeclared column names to their string values, and ``delivery_no`` is ``number``.
        """
        lineage_cols = ["line_id", "file_path", "header_line_id"]
        entry_expr = f"(extra.name, {parse_as(unquote_field('get(fields, extra.place)'), 'string')})"
        extras_expr = f"map_from_entries(transform(extras, extra -> {entry_expr})) AS extra_fields"
        passthrough_cols = [*lineage_cols, "fields", "extras"]
        field_exprs = (
            f"{_field(index)} AS {name}" for index, name in enumerate(entity.columns)
        )
        unquoted_df = (
            self.records([entity])
            .filter("defect IS NULL")
            .selectExpr(*passthrough_cols, *field_exprs)
            .selectExpr(
                *passthrough_cols,
                *(f"{unquote_field(name)} AS {name}" for name in entity.columns),
            )
        )
        parse_exprs = {
            name: parse_as(name, dtype) for name, dtype in entity.types.items()
        }
        # Evaluate the id only once, since every load filters on it.
        keyed_df = with_columns_evaluated_once(
            unquoted_df, _id=parse_exprs.pop(entity.key)
        )
        non_key_exprs = (f"{expr} AS {name}" for name, expr in parse_exprs.items())
        typed_df = keyed_df.selectExpr(
            f"_id AS {entity.key}", *non_key_exprs, *passthrough_cols
        )
        return typed_df.selectExpr(
            *entity.columns,
            *lineage_cols,
            f"{self._number}L AS delivery_no",
            extras_expr,
        )

    def cells(self) -> DataFrame:
        """Unpivot records to one row per declared column, or one ``*`` row per malformed line.

        In addition to the columns of ``records``, each cell has its ``column_name``, its index
        among the declared columns (``slot``) and its SQL type (``kind``). ``text`` is the
        unquoted field, null if absent, or the entire malformed line.
        """
        column_cases = " ".join(
            f"WHEN entity = {literal(entity.name)} THEN {_column_array(entity.types)}"
            for entity in self._wanted
        )
        malformed_expr = _column_array({"*": "string"})
        exploded_df = self.records().selectExpr(
            "*",
            f"inline(CASE WHEN defect IS NOT NULL THEN {malformed_expr} {column_cases} END)",
        )
        fields_df = exploded_df.selectExpr("*", f"{_field('slot')} AS field")
        return with_columns_evaluated_once(
            fields_df, text=f"IF(defect IS NULL, {unquote_field('field')}, line_text)"
        )


def _is_file_of(entity: Entity) -> str:
    return f"endswith(file_path, {literal('/' + entity.file_name)})"


def _lines_of(lines_df: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    return lines_df.filter(" OR ".join(_is_file_of(entity) for entity in entities))


def _field(index: int | str) -> str:
    """Return SQL for a record's field at declared column ``index``, which is null if absent."""
    return f"get(fields, get(positions, {index}))"


def _column_array(column_types: Mapping[str, str]) -> str:
    struct_exprs = (
        f"named_struct('column_name', {literal(name)}, 'kind', {literal(dtype)}, 'slot', {index})"
        for index, (name, dtype) in enumerate(column_types.items())
    )
    return f"array({', '.join(struct_exprs)})"
