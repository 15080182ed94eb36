"""Row numbering and top-N helpers that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    isnotnull,
    monotonically_increasing_id,
    when,
)

from playledger.operators.joins import look_up, split_skewed_keys
from playledger.session import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def with_row_number(df: DataFrame, output_col: str, first: int = 1) -> DataFrame:
    """Add consecutive row numbers in the current row order, without shuffling the rows.

    Rows are numbered within each partition and offset by the sizes of the preceding partitions.
    Only those sizes are collected. The rows are materialized because recomputing them could
    produce different partitions.
    """
    df_with_ids = materialize(df.withColumn(output_col, monotonically_increasing_id()))
    partition_id_expr = f"shiftright(`{output_col}`, {_ROW_BITS})"
    partition_sizes = dict(
        df_with_ids.groupBy(expr(partition_id_expr)).count().collect()
    )
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=first)
    )
    row_number_expr = f"array({offsets_sql})[int({partition_id_expr})] + `{output_col}` % {1 << _ROW_BITS}"
    return df_with_ids.withColumn(output_col, expr(row_number_expr))


def with_position(
    df: DataFrame, order: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Number all rows from 1 in ``order``, using a range sort instead of a single-task window."""
    return with_row_number(df.orderBy(*order), output_col)


def with_position_in_group(
    df: DataFrame, group_key: str, order: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Number the rows from 1 within each non-null ``group_key``, handling skewed groups.

    Small groups use a window function, which takes one shuffle. Skewed groups use a range sort,
    which spreads them across tasks but takes a second shuffle to join each group's start offset.
    """
    non_skewed, skewed = split_skewed_keys(materialize(df), group_key)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(group_key).orderBy(*order))
        .cast("bigint")
    )
    ranked_non_skewed = non_skewed.withColumn(
        output_col, when(isnotnull(group_key), row_number)
    )

    globally_ranked = with_position(skewed, [group_key, *order], output_col)
    group_offsets = globally_ranked.groupBy(group_key).agg(
        F.min(output_col).alias("group_start")
    )
    position_in_group = expr(f"`{output_col}` - group_start + 1")
    ranked_skewed = (
        look_up(globally_ranked, group_offsets, group_key)
        .withColumn(output_col, position_in_group)
        .drop("group_start")
    )
    return ranked_skewed.unionByName(ranked_non_skewed)


def build_leaderboard(df: DataFrame, measure_col: str, *tie_breakers: str) -> DataFrame:
    """Add a ``position`` by ``measure_col`` descending (nulls last), then by ``tie_breakers``."""
    return with_position(df, [desc_nulls_last(measure_col), *tie_breakers])


def get_top_n(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``position``. Each task emits at most that many."""
    position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(limit).select(position.alias("position"), "*")


def get_top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``position``.

    Spark pushes limits of up to 1,000 below the shuffle, so even a very large group shuffles at
    most ``limit`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    ranked = df.withColumn("position", position).filter(col("position") <= limit)
    return ranked.withColumn("position", expr("CAST(position AS BIGINT)"))


def get_first_per_group(
    df: DataFrame, group_keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group. Null keys form their own group."""
    return get_top_n_per_group(df, group_keys, order, 1).drop("position")
