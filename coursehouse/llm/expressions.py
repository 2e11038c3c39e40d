"""SQL text expressions for operators that run without Python UDFs."""

from __future__ import annotations

from string import ascii_uppercase

WHITESPACE = r"\x20\x09-\x0D"
# Letters, digits and all non-ASCII characters.
ALPHANUMERIC_WORD = "[a-zA-Z0-9\x80-\U0010ffff]+"


def ascii_lower(text_expr: str) -> str:
    """Return SQL that lowercases A-Z in ``text_expr`` and leaves other characters unchanged.

    ``replace`` scans bytes, so 26 calls are several times faster than one ``translate``.
    """
    for letter in ascii_uppercase:
        text_expr = f"replace({text_expr}, '{letter}', '{letter.lower()}')"
    return text_expr


def alphanumeric_words(text_expr: str) -> str:
    """Return SQL that tokenizes ``text_expr``, dropping ASCII punctuation and lowercasing A-Z.

    Null input produces an empty array.
    """
    lowercase_expr = ascii_lower(f"coalesce({text_expr}, '')")
    return f"regexp_extract_all({lowercase_expr}, r'{ALPHANUMERIC_WORD}', 0)"


def count_alphanumeric_words(text_expr: str) -> str:
    return f"bigint(regexp_count(coalesce({text_expr}, ''), r'{ALPHANUMERIC_WORD}'))"


def let(body: str, **bindings: str) -> str:
    """Wrap the SQL ``body`` in let bindings, each of which may reference earlier ones.

    Each binding is evaluated once. If it were a plain column, Spark could inline it into a lambda
    in ``body`` and re-evaluate it for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
