"""String matching, escaping and parsing. Strings are never trimmed or normalized."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower


def blank_to_null(column: str) -> Column:
    """Convert empty strings to null, preserving the column name."""
    return F.expr(f"nullif(`{column}`, '') AS `{column}`")


def equals_ignoring_case(column: str, value: str) -> Column:
    """Test for case-insensitive equality. Whitespace is significant and there are no wildcards."""
    return lower(column) == lower(lit(value))


def contains_ignoring_case(column: str, keyword: str) -> Column:
    """Test whether the column contains ``keyword`` as a substring, ignoring case."""
    return lower(column).contains(lower(lit(keyword)))


def escape(expr: str) -> str:
    """Build SQL that escapes backslashes, quotes and line breaks for single-line log output."""
    return _apply_replacements(
        expr, ("\\", r"\\"), ('"', r"\""), ("\n", r"\n"), ("\r", r"\r")
    )


def unescape(expr: str) -> str:
    r"""Build SQL that reverses :func:`escape`.

    Escaped backslashes are first replaced with the placeholder ``\b``, which :func:`escape` never
    emits as an escape sequence. This stops them from being parsed as the start of another escape.
    """
    replacements = (
        (r"\\", r"\b"),
        (r"\"", '"'),
        (r"\n", "\n"),
        (r"\r", "\r"),
        (r"\b", "\\"),
    )
    return rf"IF(contains({expr}, r'\'), {_apply_replacements(expr, *replacements)}, {expr})"


def parse_boolean(expr: str) -> str:
    """Build SQL that parses ``true``/``1`` and ``false``/``0``, ignoring case; otherwise null."""
    return f"IF(lower({expr}) IN ('true', 'false', '1', '0'), CAST({expr} AS BOOLEAN), NULL)"


def _apply_replacements(expr: str, *replacements: tuple[str, str]) -> str:
    for old, new in replacements:
        expr = f"replace({expr}, r'{old}', r'{new}')"
    return expr
