"""Point-in-time (as-of) joins between facts and versioned records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursehouse.operators.frames import summarize
from coursehouse.operators.joins import join_dimension


def with_value_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    value_col: str,
    match_col: str,
) -> DataFrame:
    """Add ``value_col`` from the key's latest version on or before the fact's ``date_col``.

    ``versions`` has ``key``, ``value_col``, ``extract_date`` and ``src_seq``. ``match_col`` records
    the match type: ``as_of``; ``first``, a fallback to the key's first version if the date is null
    or precedes all versions; or ``unknown``, with a null value, if the key has no versions.

    Versions are reduced to one per key and day before ``collect_list``, so a timeline is bounded
    by the number of days, and each fact joins to one row however often its key was resent.
    """
    daily_versions = summarize(
        versions.filter(f"{key} IS NOT NULL"),
        *(key, "extract_date"),
        opening=f"min(struct(src_seq, {value_col}))",
        closing=f"max_by({value_col}, src_seq)",
    )
    timelines = summarize(
        daily_versions,
        key,
        _first="min(opening)",
        _timeline="sort_array(collect_list(struct(extract_date, closing)), false)",
    )
    as_of_sql = f"get(filter(_timeline, entry -> entry.extract_date <= {date_col}), 0) AS _known"
    return (
        join_dimension(facts, timelines, key, "left")
        .selectExpr("*", as_of_sql)
        .selectExpr(
            *facts.columns,
            f"""CASE
                WHEN _first IS NULL THEN 'unknown'
                WHEN _known IS NULL THEN 'first'
                ELSE 'as_of'
            END AS {match_col}""",
            f"IF(_known IS NULL, _first.{value_col}, _known.closing) AS {value_col}",
        )
    )
