"""Monthly time series helpers: gap filling, percentage of monthly total and pivoting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr

from playledger.functions.calendar import format_month
from playledger.functions.measures import percent


def fill_missing_months(
    monthly: DataFrame,
    counts: Sequence[str] = (),
    per: Sequence[str] = (),
    series: str | None = None,
) -> DataFrame:
    """Fill the gaps in an aggregate keyed by ``month`` (a date) and format months as ``yyyy-MM``.

    Each ``per`` group is filled from its own first to its last month, for every ``series`` value
    that occurs in the group. In added rows, the ``counts`` columns are 0 and all other measures
    are null.

    Each group is collected into one row, so the input is computed only once. The row size is
    bounded by the number of months, provided that ``series`` has low cardinality (e.g. a label).
    """
    key_cols = ["month", series] if series else ["month"]
    measures = [name for name in monthly.columns if name not in (*per, *key_cols)]
    key_expr = f"struct({', '.join(key_cols)})"
    value_expr = f"struct({', '.join(measures)})"
    grouped = monthly.groupBy(*per).agg(
        expr(
            f"map_from_entries(collect_list(struct({key_expr}, {value_expr}))) AS points"
        ),
        expr("sequence(min(month), max(month), INTERVAL 1 MONTH) AS months"),
        *([collect_set(series).alias(series)] if series else []),
    )
    spine = grouped.withColumn("month", explode("months"))
    if series:
        spine = spine.withColumn(series, explode(series))
    return (
        spine.selectExpr(
            *per, *key_cols, f"try_element_at(points, {key_expr}) AS point"
        )
        .selectExpr(
            *per,
            *key_cols,
            *(
                (
                    f"coalesce(point.{name}, 0) AS {name}"
                    if name in counts
                    else f"point.{name}"
                )
                for name in measures
            ),
        )
        .withColumn("month", format_month())
    )


def share_of_month(measure: str, *per: str) -> Column:
    """Return ``measure`` as a percentage of the monthly total, ignoring nulls.

    Use only on aggregated rows.
    """
    return percent(col(measure), F.sum(measure).over(Window.partitionBy(*per, "month")))


def pivot_series(
    chart: DataFrame, series: str, column_names: Mapping[Any, str], measure: str
) -> DataFrame:
    """Pivot to one row per month, with a column for each ``series`` value in ``column_names``."""
    pivoted = (
        chart.groupBy("month").pivot(series, list(column_names)).agg(F.max(measure))
    )
    return pivoted.toDF("month", *column_names.values())
