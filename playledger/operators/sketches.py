"""Bounded-size sketches for aggregations that would otherwise shuffle the full play history."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from playledger.functions.calendar import epoch_to_month, format_month, epoch_to_year
from playledger.operators.plays import filter_valid_timestamps, nullify_empty_mbids
from playledger.session import create_snapshot

# 2**14 HyperLogLog registers: at most 16 KiB, with a standard error of 0.8 percent.
_HLL_PRECISION = 14

_REACH_COLUMNS = {
    "listeners": "user_id",
    "artists": "artist_mbid",
    "tracks": "track_mbid",
}

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_artist_listeners(plays: DataFrame) -> DataFrame:
    """Estimate the number of distinct ``listeners`` per year and artist name."""
    estimate = hll_sketch_estimate(hll_sketch_agg("user_id", _HLL_PRECISION))
    valid_plays = filter_valid_timestamps(plays).filter("artist_name IS NOT NULL")
    return valid_plays.groupBy(epoch_to_year(), "artist_name").agg(
        estimate.alias("listeners")
    )


def build_reach_sketches(plays: DataFrame) -> DataFrame:
    """Build mergeable monthly HLL sketches of ``listeners``, ``artists`` and ``tracks``."""
    sketches = (
        hll_sketch_agg(source_col, _HLL_PRECISION).alias(name)
        for name, source_col in _REACH_COLUMNS.items()
    )
    monthly = (
        nullify_empty_mbids(filter_valid_timestamps(plays))
        .groupBy(epoch_to_month())
        .agg(*sketches)
    )
    return monthly.withColumn("month", format_month())


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year and overall (``all``) from monthly sketches."""
    period = expr("explode(array(month, left(month, length(month) - 3), 'all'))")
    return _estimate_distinct_counts(sketches.withColumn("period", period), "period")


def estimate_reach_between(
    sketches: DataFrame, start_month: str, end_month: str
) -> DataFrame:
    """Estimate distinct counts over an inclusive range of months (``yyyy-MM``)."""
    return _estimate_distinct_counts(
        sketches.filter(col("month").between(start_month, end_month))
    )


def find_heavy_hitter_tracks(plays: DataFrame, min_share: float) -> DataFrame:
    """Return the tracks with at least ``min_share`` of their month's rows, with their ``plays``.

    The first pass counts plays in a fixed number of hash buckets per month. A heavy hitter can
    only be in a bucket that itself reaches ``min_share``, and a month has at most ``1 / min_share``
    of those. The second pass counts only the tracks in these buckets, so the long tail is not
    shuffled and there are no false negatives.
    """
    num_buckets = math.ceil(16 / min_share)
    bucketed = (
        filter_valid_timestamps(plays)
        .filter("artist_name IS NOT NULL AND track_name IS NOT NULL")
        .select(epoch_to_month(), "artist_name", "track_name")
        .withColumn(
            "counter", expr(f"pmod(xxhash64(artist_name, track_name), {num_buckets})")
        )
    )
    month_total = F.sum("plays").over(Window.partitionBy("month"))
    is_heavy = col("plays") / col("month_rows") >= min_share
    bucket_counts = bucketed.groupBy("month", "counter").agg(expr("count(*) AS plays"))
    heavy_buckets = create_snapshot(
        bucket_counts.withColumn("month_rows", month_total)
        .filter(is_heavy)
        .drop("plays")
    )
    return (
        bucketed.join(heavy_buckets.for_join(), ["month", "counter"])
        .groupBy("month", "artist_name", "track_name", "month_rows")
        .agg(expr("count(*) AS plays"))
        .filter(is_heavy)
        .select(format_month(), "artist_name", "track_name", "plays")
    )


def estimate_duration_quantiles(plays: DataFrame) -> DataFrame:
    """Estimate quantiles of positive durations per year and label, within 0.05% rank error."""
    quantiles = percentile_approx("duration", list(_QUANTILES.values()), 2000)
    return (
        plays.filter("is_metal IS NOT NULL AND duration > 0")
        .groupBy(epoch_to_year(), "is_metal")
        .agg(expr("count(*) AS plays"), quantiles.alias("quantiles"))
        .selectExpr(
            "yr",
            "is_metal",
            "plays",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)),
        )
    )


def _estimate_distinct_counts(sketches: DataFrame, *group_cols: str) -> DataFrame:
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _REACH_COLUMNS
    )
    return sketches.groupBy(*group_cols).agg(*estimates)
