"""Size-bounded, class-balanced sampling of labelled rows for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from playledger.operators.joins import look_up
from playledger.session import create_snapshot


def balanced_sample(
    df: DataFrame, label: Column, cost: Column, budget: int
) -> DataFrame:
    """Return a stratified sample of distinct rows whose total ``cost`` is at most ``budget``.

    The budget is split equally across the values of ``label``, which must not be null, so that rare
    classes are represented. Rows are selected in row-hash order, skipping any that cost more than
    the per-class budget. Rows are pre-filtered on the same hash before the shuffle.
    """
    hashed = df.select(
        label.alias("label"),
        cost.alias("cost"),
        (xxhash64(*df.columns) / 2.0**64 + 0.5).alias("lot"),
        struct("*").alias("row"),
    )
    class_totals = create_snapshot(
        hashed.groupBy("label").agg(F.sum("cost").alias("total"))
    )
    class_budget = budget // max(1, class_totals.count)
    candidates = (
        look_up(hashed, class_totals.for_join(), "label")
        .filter(f"cost <= {class_budget} AND lot * total <= {2 * class_budget}")
        .distinct()
    )
    class_window = Window.partitionBy("label").orderBy("lot")
    with_running_cost = candidates.withColumn("spent", F.sum("cost").over(class_window))
    return with_running_cost.filter(col("spent") <= class_budget).select("row.*")
