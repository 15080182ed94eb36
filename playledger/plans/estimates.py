"""Queries that use sketches, filters and signatures to avoid full shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.jobs import models
from playledger.operators import sketches
from playledger.operators.enrich import with_duration, with_label
from playledger.operators.similarity import find_similar_listeners
from playledger.plans.inputs import load_distinct_plays
from playledger.session import new_scratch_path
from playledger.sources.store import read_table, scan_plays


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listeners per artist and year."""
    return sketches.estimate_artist_listeners(scan_plays(spark, data_dir))


def approx_period_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners, artists and tracks per month, per year and overall.

    The estimates are computed from stored sketches.
    """
    sketches_path = new_scratch_path(spark)
    models.summarise_reach(spark, data_dir, sketches_path)
    return models.period_reach(spark, sketches_path)


def approx_heavy_tracks(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the tracks with at least ``min_share`` of a month's rows, without ranking all tracks."""
    return sketches.find_heavy_hitter_tracks(scan_plays(spark, data_dir), min_share)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quantiles of the played tracks by year and genre label."""
    plays = load_distinct_plays(spark, data_dir, "artist_mbid", "track_mbid")
    labelled = with_label(plays, read_table(spark, data_dir, "artists"))
    tracks = read_table(spark, data_dir, "tracks")
    return sketches.estimate_duration_quantiles(with_duration(labelled, tracks))


def approx_similar_listeners(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, min_artists: int = 10
) -> DataFrame:
    """Find pairs of listeners who play largely the same artists, such as duplicate accounts."""
    return find_similar_listeners(scan_plays(spark, data_dir), threshold, min_artists)
