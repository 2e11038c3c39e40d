"""Read CSV files of any size in parallel, even if quoted values contain line breaks.

Spark reads a multiline CSV file in a single task, because an input split may start inside
quotes. This module reads the file as plain lines and computes each line's quote state transition
for both starting states: it opens a quoted field, closes one, both or neither. Transitions are
composed within fixed-size chunks of lines (``stretch``) and then across the chunks of a file to
identify continuation lines. Only those lines are shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coursehouse.functions.csv_fields import is_complete_record, has_unclosed_quote
from coursehouse.functions.literals import literal
from coursehouse.operators.frames import union_by_name, summarize
from coursehouse.operators.joins import anti_join, join_dimension
from coursehouse.sources.lines import number_lines, with_origin
from coursehouse.storage.files import FileSystem
from coursehouse.workspace import materialize

# The chunk size affects only the execution plan, not the result.
LINES_PER_STRETCH = 1 << 20

_RUNNING_WINDOW_FRAME = "ROWS UNBOUNDED PRECEDING"


def _strip_trailing_cr(text: str) -> str:
    return rf"IF(endswith({text}, '\r'), left({text}, length({text}) - 1), {text})"


_CONTINUATION_LINE = f"""('"' || {_strip_trailing_cr("line_text")})"""
_OPENS_QUOTE = f"""contains(line_text, '"') AND {has_unclosed_quote("line_text")}"""
_CLOSES_QUOTE = (
    f"""contains(line_text, '"') AND {is_complete_record(_CONTINUATION_LINE)}"""
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder, including headers, as ``file_path``, ``line_id`` and ``record``.

    A record with an unclosed quote ends at its first line, and one with an improperly closed
    quote is null. Record boundaries are unreliable after a file's first malformed record, so
    callers must stop there.
    """
    line_sep = _detect_line_ending(FileSystem(spark, path).first_bytes(path))
    raw_df = with_origin(spark.read.text(path, lineSep=line_sep))
    observation = Observation()
    lines_df = number_lines(
        raw_df.observe(observation, F.expr(f"count_if({_OPENS_QUOTE}) AS open_lines"))
    )
    records_df = lines_df
    if (
        observation.get["open_lines"]
        and not (spans_df := _find_multiline_spans(lines_df)).isEmpty()
    ):
        multiline_df = lines_df.join(spans_df, ["file_path", "line_id"])
        multiline_df = materialize(multiline_df, "spanned-lines")
        records_df = union_by_name(
            [
                anti_join(lines_df, multiline_df, ["line_id"]),
                _merge_multiline_records(multiline_df, line_sep),
            ]
        )
    return records_df.selectExpr(
        "file_path", "line_id", f"{_strip_trailing_cr('line_text')} AS record"
    ).filter("NOT record <=> ''")


def scan_lines(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return a file's first line and all non-empty lines, without materializing or numbering them.

    The columns are ``file_path``, ``split_start`` and ``record``, which is a complete record
    unless a quoted value contains a line break.
    """
    head_bytes = FileSystem(spark, path).first_bytes(path)
    line_sep = _detect_line_ending(head_bytes)
    lines_df = with_origin(spark.read.text(path, lineSep=line_sep)).selectExpr(
        "file_path", "split_start", f"{_strip_trailing_cr('line_text')} AS record"
    )
    first_line = (
        head_bytes.decode("utf-8-sig", "replace")
        .partition(line_sep)[0]
        .removesuffix("\r")
    )
    return first_line, lines_df.filter("record != ''")


def _detect_line_ending(head_bytes: bytes) -> str:
    """A lone carriage return if the first header ends in one, and otherwise a line feed."""
    return "\r" if re.match(rb"[^\r\n]*\r+(?![\r\n])", head_bytes) else "\n"


def _accumulate_quote_transitions(
    transitions_df: DataFrame, window_spec: str
) -> DataFrame:
    """Add the cumulative quote state transition at each row as ``all_set`` and ``all_flip``.

    A non-null ``sets`` forces the state to inside or outside quotes. Otherwise, ``flips``
    determines whether the state is toggled or left unchanged.
    """
    running_window = f"OVER ({window_spec} {_RUNNING_WINDOW_FRAME})"
    return transitions_df.selectExpr(
        "*", f"count_if(flips) {running_window} % 2 = 1 AS all_flip"
    ).selectExpr(
        "*", f"last(sets != all_flip, true) {running_window} != all_flip AS all_set"
    )


def _find_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Map each ``line_id`` in a multiline record to the ``start`` line of that record."""
    chunk_window = "PARTITION BY file_path, stretch ORDER BY line_id"
    file_window = "PARTITION BY file_path ORDER BY stretch"
    chunk_keys = ["file_path", "stretch"]
    transitions_df = (
        lines_df.selectExpr(
            "file_path",
            "line_id",
            f"{_OPENS_QUOTE} AS opens",
            f"{_CLOSES_QUOTE} AS closes",
        )
        .filter(f"opens OR closes OR line_id % {LINES_PER_STRETCH} = 0")
        .selectExpr(
            *("file_path", "line_id", f"line_id DIV {LINES_PER_STRETCH} AS stretch"),
            *("IF(opens != closes, opens, NULL) AS sets", "opens AND closes AS flips"),
        )
    )
    transitions_df = materialize(
        _accumulate_quote_transitions(transitions_df, chunk_window), "quotes"
    )
    chunks_df = summarize(
        transitions_df,
        *chunk_keys,
        sets="max_by(all_set, line_id)",
        flips="max_by(all_flip, line_id)",
    )
    initial_states_df = _accumulate_quote_transitions(
        chunks_df, file_window
    ).selectExpr(
        *chunk_keys,
        f"lag(coalesce(all_set, all_flip), 1, false) OVER ({file_window}) AS entered_inside",
    )
    states_df = (
        transitions_df.join(initial_states_df, chunk_keys)
        .selectExpr("*", "coalesce(all_set, entered_inside != all_flip) AS inside")
        .selectExpr(
            "*",
            f"coalesce(lag(inside) OVER ({chunk_window}), entered_inside) AS was_inside",
        )
        .selectExpr("*", "IF(inside AND NOT was_inside, line_id, NULL) AS opened")
    )
    prior_starts_df = summarize(
        states_df, *chunk_keys, opened="max(opened)"
    ).selectExpr(
        *chunk_keys, f"lag(opened) IGNORE NULLS OVER ({file_window}) AS opened_earlier"
    )
    next_chunk_start = f"(stretch + 1) * {LINES_PER_STRETCH}"
    ranges_df = states_df.join(prior_starts_df, chunk_keys).selectExpr(
        "*",
        f"coalesce(max(opened) OVER ({chunk_window} {_RUNNING_WINDOW_FRAME}), opened_earlier) AS start",
        f"coalesce(lead(line_id) OVER ({chunk_window}), {next_chunk_start}) AS next_step",
    )
    # Exclude unclosed quotes, which would span the rest of the file and shuffle all of it.
    closed_df = ranges_df.filter("was_inside AND NOT inside").select(
        "file_path", "start"
    )
    quoted_ranges_df = join_dimension(
        ranges_df.filter("inside"), closed_df, ["file_path", "start"]
    )
    line_ids_expr = (
        "explode(sequence(coalesce(opened, line_id + 1), next_step)) AS line_id"
    )
    return materialize(
        quoted_ranges_df.selectExpr("file_path", "start", line_ids_expr), "spans"
    )


def _merge_multiline_records(multiline_df: DataFrame, line_sep: str) -> DataFrame:
    """Return one row per record, merging only well-formed ones since unclosed ones are unbounded."""
    validity_df = summarize(
        multiline_df,
        *("file_path", "start"),
        is_closed=f"bool_or(line_id > start AND {_CLOSES_QUOTE})",
        is_sound=f"bool_and(line_id = start OR {_CLOSES_QUOTE} OR {has_unclosed_quote(_CONTINUATION_LINE)})",
    )
    flagged_df = join_dimension(multiline_df, validity_df, ["file_path", "start"])
    sorted_lines_expr = "sort_array(collect_list(struct(line_id, line_text))).line_text"
    record_expr = f"IF(bool_and(is_closed AND is_sound), array_join({sorted_lines_expr}, {literal(line_sep)}), NULL)"
    filtered_df = flagged_df.filter("is_closed AND is_sound OR line_id = start")
    records_df = summarize(filtered_df, "file_path", "start", line_text=record_expr)
    return records_df.withColumnRenamed("start", "line_id")
