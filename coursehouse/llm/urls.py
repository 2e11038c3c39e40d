"""URL parsing, and allowlist and blocklist matching by host and path."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursehouse.llm.expressions import alphanumeric_words, ascii_lower

ALLOW, BLOCK = "allow", "block"


def _extract_url_part(group: int) -> str:
    return f"regexp_extract(coalesce(url, ''), r'://([^/?#]*)([^?#]*)\\??([^#]*)', {group})"


# SQL expressions over the url column. All parts are empty if it is null or lacks "://".
HOST = ascii_lower(_extract_url_part(1))
PATH = _extract_url_part(2)
QUERY = _extract_url_part(3)


class ListEntry(NamedTuple):
    """An allowlist or blocklist entry for a host and its subdomains, under a ``path`` prefix."""

    verdict: str
    host: str
    path: str


def match_list_entry(entries: Sequence[ListEntry]) -> Column:
    """Return ``rule`` and ``verdict`` of the longest entry matching columns ``host`` and ``path``.

    The result is null if no entry matches. Ties are broken by list order.
    """
    host = F.concat(F.lit("."), "host")
    case_expr = F.when(F.lit(False), None)
    for entry in sorted(entries, key=lambda entry: -len(entry.host + entry.path)):
        is_match = host.endswith(f".{entry.host}") & F.col("path").startswith(
            entry.path
        )
        case_expr = case_expr.when(
            is_match, F.struct(F.lit(entry.host + entry.path), F.lit(entry.verdict))
        )
    return case_expr.cast("struct<rule: string, verdict: string>")


def url_tokens() -> Column:
    """Return the distinct tokens of column ``url``, prefixed by URL part, as in ``host:casino``.

    Numeric tokens are excluded because they usually identify a single page.
    """
    token_exprs = (
        f"transform(filter({alphanumeric_words(sql)}, word -> word RLIKE '[^0-9]'), "
        f"word -> '{name}:' || word)"
        for name, sql in {"host": HOST, "path": PATH, "query": QUERY}.items()
    )
    return F.expr(f"array_distinct(concat({', '.join(token_exprs)}))")
