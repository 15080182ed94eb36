"""Helpers to parallelize expensive text parsing and evaluate it only once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame across all cores if it has fewer input files than cores.

    A Parquet row group is read by a single task, however much compressed text it holds.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or len(df.inputFiles()) >= parallelism
        else df.repartition(parallelism)
    )


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns whose expressions are evaluated only once per row.

    The optimizer inlines a column's expression into every filter that references it. It cannot
    inline generator output, so the columns are added through a single-row generator.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")
