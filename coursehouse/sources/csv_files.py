"""Read and write the CSV dialect of extracts and exports: UTF-8, a header, and doubled quotes.

Commas, quotes, backslashes, line breaks and surrounding whitespace survive a round trip.
Fields are parsed with the same rules as delivery files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursehouse.functions.csv_fields import (
    count_fields,
    parse_header,
    split_fields,
    unquote_field,
)
from coursehouse.operators.frames import with_columns_evaluated_once, summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.operators.sequences import with_position
from coursehouse.sources.records import read_records, scan_lines
from coursehouse.workspace import materialize_with_metrics

DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Gzip isn't splittable, so cap rows per file. Higher compression levels are slower for little gain.
_GZIP = {
    "compression": "gzip",
    "maxRecordsPerFile": "500000",
    "zlib.compress.level": "FOUR",
}

_RECORD_ERROR_EXPR = r"""CASE
    WHEN width IS NULL THEN 'a quoted field is not closed before a comma or the end of a line'
    WHEN contains(record, '\r') AND regexp_replace(record, r'(?<=\A|,)"(?:[^"]++|"")*+"', '')
        LIKE '%\r%' THEN 'a carriage return stands outside of quotes'
END"""


class MalformedRecordError(ValueError):
    """A CSV record can't be parsed. ``record`` is its 1-based number, or 0 for the header."""

    def __init__(self, file_path: str, record_number: int, reason: str):
        super().__init__(
            f"{file_path}, {f'record {record_number}' if record_number else 'header'}: {reason}"
        )
        self.record = record_number


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a new directory of CSV part files, optionally gzipped. Nulls become empty fields."""
    df.write.options(**DIALECT, **(_GZIP if compressed else {})).csv(path, header=True)


def read_csv(spark: SparkSession, path: str, position: str | None = None) -> DataFrame:
    """Read a CSV file or directory of part files as string columns named by the header.

    If ``position`` names a column missing from the header, it is added with values that increase
    in file order. For duplicate column names, the first is used. Blank lines are skipped, and
    short records are padded with nulls.

    Malformed quoting, extra fields or mismatched part file headers would lose or shift values,
    so the first occurrence raises ``MalformedRecordError`` before any row is returned.

    The result may read lazily from the source files, which must not change while it is in use.
    """
    header, records = _try_read_unnumbered(spark, path, position) or _read_numbered(
        spark, path, position
    )
    column_exprs = {name: f"get(fields, {header.index(name)})" for name in header}
    column_exprs = {
        name: f"nullif({unquote_field(field)}, '')"
        for name, field in column_exprs.items()
    }
    if position and position not in header:
        column_exprs[position] = "line_id - headers_so_far"
    parsed = with_columns_evaluated_once(records, fields=split_fields("record"))
    return parsed.selectExpr(*column_exprs.values()).toDF(*column_exprs)


def _validate_records(records: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        records, width=count_fields("record")
    ).withColumn("flaw", F.expr(_RECORD_ERROR_EXPR))


def _try_read_unnumbered(
    spark: SparkSession, path: str, position: str | None
) -> tuple[list[str], DataFrame] | None:
    """Return the header and data records, or ``None`` if line numbering is required.

    This fast path applies when every line is a valid record, and all files start with the same
    header line and don't repeat it. One scan checks this, and nothing is materialized.
    """
    first_line, lines = scan_lines(spark, path)
    [header] = spark.sql(
        f"SELECT {parse_header(':line')}", {"line": first_line}
    ).first()
    if not header or (position and position not in header):
        return None
    is_header = F.col("record") == first_line
    tagged_lines = lines.withColumns(
        {"is_header": is_header, "slot": F.monotonically_increasing_id()}
    )
    file_stats = summarize(
        _validate_records(tagged_lines),
        "file_path",
        is_sound=f"bool_and(flaw IS NULL AND width <= {len(header)})",
        headers="count_if(is_header)",
        header_leads="min(IF(is_header, slot, NULL)) <=> min(IF(split_start = 0, slot, NULL))",
    )
    if file_stats.filter("NOT (is_sound AND headers = 1 AND header_leads)").isEmpty():
        return header, lines.filter(~is_header)
    return None


def _read_numbered(
    spark: SparkSession, path: str, position: str | None
) -> tuple[list[str], DataFrame]:
    """Return the header and data records of any input, using a materialized, line-numbered copy."""
    records = read_records(spark, path)
    validated = _validate_records(records)
    # Including collect_set makes Spark use hash aggregation instead of sorting all records.
    file_stats = summarize(
        validated,
        "file_path",
        header_line="min(line_id)",
        first_record="min_by(record, line_id)",
        most_fields="max(width)",
        flaws="size(collect_set(flaw))",
    )
    file_stats, metrics = materialize_with_metrics(
        file_stats.withColumn("header", F.expr(parse_header("first_record"))),
        "headers",
        names="min_by(header, header_line)",
        is_broken="min(header) != max(header) OR bool_or(flaws > 0 OR most_fields > size(header))",
    )
    header = list(metrics["names"] or ())
    if metrics["is_broken"]:
        raise _first_malformed_record_error(validated, file_stats, header)
    header_lines = file_stats.select("file_path", "header_line")
    if position and position not in header:
        header_lines = with_position(header_lines, ["header_line"], "headers_so_far")
    return header, join_dimension(records, header_lines, "file_path").filter(
        "line_id > header_line"
    )


def _first_malformed_record_error(
    records: DataFrame, file_stats: DataFrame, header: list[str]
) -> MalformedRecordError:
    reason_expr = """coalesce(flaw, CASE
        WHEN header != first_header THEN 'it differs from that of the first part file'
        WHEN width > size(header)
        THEN format_string('%d fields under a header of %d', width, size(header))
    END)"""
    line_id, file_path, reason = (
        join_dimension(records, file_stats, "file_path")
        .withColumn("first_header", F.lit(header).cast("array<string>"))
        .selectExpr("line_id", "file_path", f"{reason_expr} AS reason")
        .filter("reason IS NOT NULL")
        .orderBy("line_id")
        .first()
    )
    preceding_records = records.filter(
        (F.col("file_path") == file_path) & (F.col("line_id") < line_id)
    )
    return MalformedRecordError(file_path, preceding_records.count(), reason)
