"""Strict parsing of semi-structured JSON stored as VARIANT values.

The API sends every value as a JSON string and uses anything else, such as ``{}`` or a bare number,
to indicate a missing value. These helpers take and return SQL expression strings, so they can be
nested and used inside SQL lambdas.
"""

from __future__ import annotations


def text(value: str) -> str:
    """Extract the variant ``value`` as a string, or null if it is not a JSON string."""
    return f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS STRING), NULL)"


def mbid(value: str) -> str:
    """Extract an MBID like :func:`text`, converting an empty string to null."""
    return f"nullif({text(value)}, '')"


def number(value: str, data_type: str = "BIGINT", max_digits: int | None = None) -> str:
    """Cast a JSON string of digits to ``data_type``, or null if it is invalid or out of range."""
    pattern = rf"r'\A[0-9]{{1,{max_digits or ''}}}\z'"
    return f"TRY_CAST(regexp_extract({text(value)}, {pattern}, 0) AS {data_type})"


def shaped(value: str, shape: str, path: str = "$") -> str:
    """Extract ``path`` from ``value`` using the schema ``shape``. Mismatched fields are null."""
    return f"try_variant_get({value}, '{path}', '{shape}')"


def items(value: str, shape: str, path: str = "$") -> str:
    """Extract an array of ``shape`` elements, wrapping a non-array value in a one-element array."""
    as_array = shaped(value, f"ARRAY<{shape}>", path)
    as_element = shaped(value, shape, path)
    return f"coalesce({as_array}, array({as_element}))"
