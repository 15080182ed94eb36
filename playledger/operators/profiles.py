"""Album summaries and listener taste profiles, built from timestamped, deduplicated plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull, lit

from playledger.functions.measures import percent
from playledger.operators.enrich import get_latest_records, with_duration
from playledger.operators.joins import look_up
from playledger.operators.ranking import with_position
from playledger.session import materialize, create_snapshot


def albums(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Summarize each played album mbid: most common names, tracks, duration, listeners and plays."""
    album_plays = materialize(plays.filter("album_mbid IS NOT NULL"))
    play_stats = album_plays.groupBy("album_mbid").agg(
        expr("count(DISTINCT user_id) AS listeners"), expr("count(*) AS playcount")
    )
    track_stats = (
        with_duration(album_plays.select("album_mbid", "track_mbid").distinct(), tracks)
        .groupBy("album_mbid")
        .agg(expr("count(track_mbid) AS tracks"), expr("try_sum(duration) AS duration"))
    )
    summary = play_stats.join(track_stats, "album_mbid")
    for name_col in "album_name", "artist_name":
        most_common_names = _get_most_played(
            album_plays, "album_mbid", name_col, count("*")
        )
        summary = summary.join(most_common_names, "album_mbid", "left")
    return summary.select(
        "album_mbid",
        "album_name",
        "artist_name",
        "tracks",
        "duration",
        "listeners",
        "playcount",
    )


def build_taste_profiles(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Profile each listener's artists by audience, formation year and origin, weighted by plays.

    ``obscurity`` is the percentage of listeners whose median artist has a larger audience. Plays
    of unknown artists are excluded.
    """
    artist_details = get_latest_records(
        artists, "artist_mbid", "listeners", "yearformed", "placeformed"
    )
    play_counts = plays.groupBy("user_id", "artist_mbid").agg(expr("count(*) AS plays"))
    enriched_counts = materialize(
        look_up(play_counts, artist_details, "artist_mbid", "inner")
    )

    median_audiences = create_snapshot(
        _compute_weighted_median(enriched_counts, "listeners", "median_audience")
    )
    num_ranked_above = F.min("position") - 1
    obscurity_scores = (
        with_position(median_audiences.rows, [desc("median_audience")])
        .groupBy("median_audience")
        .agg(percent(num_ranked_above, lit(median_audiences.count)).alias("obscurity"))
    )
    return (
        enriched_counts.groupBy("user_id")
        .agg(expr("sum(plays) AS plays"))
        .join(
            look_up(median_audiences.rows, obscurity_scores, "median_audience"),
            "user_id",
            "left",
        )
        .join(
            _compute_weighted_median(enriched_counts, "yearformed", "median_formed"),
            "user_id",
            "left",
        )
        .join(
            _get_most_played(enriched_counts, "user_id", "placeformed", F.sum("plays")),
            "user_id",
            "left",
        )
        .withColumnRenamed("placeformed", "top_place")
        .select(
            "user_id",
            "plays",
            "median_audience",
            "median_formed",
            "top_place",
            "obscurity",
        )
    )


def _get_most_played(
    df: DataFrame, key: str, value_col: str, plays_agg: Column
) -> DataFrame:
    """Return the most played non-empty ``value_col`` per ``key``; the lowest value wins ties."""
    play_counts = (
        df.filter(col(value_col) != "")
        .groupBy(key, value_col)
        .agg(plays_agg.alias("plays"))
    )
    return play_counts.groupBy(key).agg(
        expr(f"min(struct(-plays, {value_col})).{value_col} AS {value_col}")
    )


def _compute_weighted_median(
    play_counts: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Compute each listener's exact lower median of ``value_col``, weighted by ``plays``.

    Cumulative sums are computed within logarithmic buckets about 1% wide and then across buckets,
    so no single task has to sort all of a listener's rows.
    """
    bucket_keys = ["user_id", "band"]
    bucketed = play_counts.filter(isnotnull(value_col)).selectExpr(
        "user_id",
        value_col,
        "plays",
        f"floor(100 * ln(greatest({value_col}, 1))) AS band",
    )
    listener_window = Window.partitionBy("user_id")
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(expr("sum(plays) AS size"))
    bucket_totals = bucket_totals.select(
        *bucket_keys,
        (F.sum("size").over(listener_window.orderBy("band")) - col("size")).alias(
            "below"
        ),
        F.sum("size").over(listener_window).alias("total"),
    )
    cumulative_plays = col("below") + F.sum("plays").over(
        Window.partitionBy(*bucket_keys).orderBy(value_col)
    )
    running_totals = bucketed.join(bucket_totals, bucket_keys).withColumn(
        "reached", cumulative_plays
    )
    return (
        running_totals.filter("2 * reached >= total")
        .groupBy("user_id")
        .agg(F.min(value_col).alias(output_col))
    )
