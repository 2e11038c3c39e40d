"""SQL expressions for splitting a CSV line into fields.

``from_csv`` is unsuitable because it needs the schema in advance and silently repairs
malformed quoting. Here, each file has its own header and malformed lines must be reported.
"""

from __future__ import annotations

# A field is quoted if it starts with a quote and literal otherwise. Possessive quantifiers
# keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_UNCLOSED_LINE_PATTERN = rf'\A(?:(?:{_FIELD_PATTERN}),)*+"(?:[^"]++|"")*+\z'


def split_fields(line: str) -> str:
    """Split a line into fields, preserving quotes. Evaluates to null for malformed quoting."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {is_complete_record(line)} THEN regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),')
    END"""


def count_fields(line: str) -> str:
    """Count the fields ``split_fields`` would return, skipping the split if there are no quotes."""
    return f"""IF(
        contains({line}, '"'),
        array_size({split_fields(line)}),
        octet_length({line}) - octet_length(replace({line}, ',')) + 1
    )"""


def unquote_field(field: str) -> str:
    """Strip enclosing quotes and unescape doubled quotes in a field from ``split_fields``."""
    content = f"substring({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace({content}, '""', '"'), {field})"""


def parse_fields(line: str) -> str:
    """Split a line and unquote all its fields.

    Spark interprets lambdas, so this is slower than applying ``unquote_field`` to each field.
    """
    return f"transform({split_fields(line)}, field -> {unquote_field('field')})"


def parse_header(line: str) -> str:
    """Parse column names, stripping any BOM. An empty or malformed header gives an empty array."""
    header = rf"nullif(regexp_replace({line}, r'\A\x{{FEFF}}', ''), '')"
    return f"coalesce({parse_fields(header)}, array())"


def is_complete_record(line: str) -> str:
    """Check that every quoted field closes immediately before a comma or the end of the line."""
    return f"({line} RLIKE r'{_LINE_PATTERN}')"


def has_unclosed_quote(line: str) -> str:
    """Check whether an otherwise well-formed line ends in an unterminated quoted field."""
    return f"({line} RLIKE r'{_UNCLOSED_LINE_PATTERN}')"
