"""Document column expressions and join helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from playledger.operators.ranking import get_first_per_group


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def document_key(*content_cols: str) -> Column:
    """Build a composite key from the id and ``content_cols``, so ids may be null or duplicated.

    Keys sort by ``doc_id`` with nulls last and are never null themselves. Their type exactly
    matches the type read back from storage; otherwise a join with stored keys would add a cast
    and another shuffle.
    """
    key = struct(isnull("doc_id"), "doc_id", xxhash64(*content_cols))
    return key.cast("struct<unnamed: boolean, doc_id: bigint, content: bigint>")


def deduplicate_by_key(docs: DataFrame, *content_cols: str) -> DataFrame:
    """Return one ``(key, document)`` per :func:`document_key`, with the full row as a struct.

    Duplicates are dropped before the shuffle, and a later join on ``key`` needs no extra shuffle.
    """
    keyed = docs.select(
        document_key(*content_cols).alias("key"), struct("*").alias("document")
    )
    return get_first_per_group(keyed, ["key"], ["key"])
