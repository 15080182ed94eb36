"""Artist recommendations based on transitions between consecutively played artists.

Consecutive plays are as informative about taste as all pairs of a listener's artists, and their
number grows only linearly with the plays. Scoring follows the observed transitions, which avoids
a cross join between listeners and the full catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, desc, expr, lit

from playledger.operators.joins import look_up
from playledger.operators.ranking import build_leaderboard, get_top_n_per_group
from playledger.operators.sequence import artist_changes
from playledger.operators.suggestions import (
    rank_unheard_artists,
    get_first_unheard_artists,
)
from playledger.session import materialize

# Smoothing term added to an artist's listener count to down-weight transitions with low support.
_PRIOR_LISTENERS = 10

# Strengths are integer multiples of this value, so their sums do not depend on summation order.
_SCORE_PRECISION = 1e-9


def recommend_artists(plays_df: DataFrame, limit: int = 10) -> DataFrame:
    """Recommend ``limit`` unheard artists per listener, or all of them if fewer exist.

    All observed transitions contribute to the score. Listeners with too few candidates fall back
    to the most popular artists, with a ``score`` of 0.
    """
    plays_df = plays_df.filter("time_utc IS NOT NULL AND artist_name IS NOT NULL")
    heard_df = materialize(plays_df.select("user_id", "artist_name").distinct())
    listener_counts_df = heard_df.groupBy("artist_name").agg(
        expr("count(*) AS listeners")
    )
    popular_df = build_leaderboard(listener_counts_df, "listeners", "artist_name")

    transitions_df = _compute_transition_shares(plays_df, popular_df.drop("position"))
    ranked_df = materialize(
        rank_unheard_artists(
            heard_df.withColumn("weight", lit(1)), transitions_df, limit
        )
    )

    users_at_limit_df = ranked_df.filter(col("position") == limit).select("user_id")
    fallback_df = _get_popular_unheard_artists(
        look_up(heard_df, users_at_limit_df, "user_id", "left_anti"), popular_df, limit
    )
    fallback_df = fallback_df.join(ranked_df, ["user_id", "artist_name"], "left_anti")
    candidates_df = ranked_df.unionByName(fallback_df).withColumnRenamed(
        "position", "preference"
    )
    top_n_df = get_top_n_per_group(
        candidates_df, ["user_id"], [desc("score"), "preference"], limit
    )
    return top_n_df.selectExpr(
        "user_id", "position", "artist_name", f"score * {_SCORE_PRECISION} AS score"
    )


def _compute_transition_shares(
    plays_df: DataFrame, listener_counts_df: DataFrame
) -> DataFrame:
    """Compute the smoothed share of each artist's listeners who played ``target`` adjacent to it."""
    both_directions_sql = "stack(2, from_artist, to_artist, to_artist, from_artist)"
    transitions_df = (
        artist_changes(plays_df)
        .selectExpr("user_id", f"{both_directions_sql} AS (artist_name, target)")
        .groupBy("artist_name", "target")
        .agg(count_distinct("user_id").alias("together"))
    )
    strength_sql = f"ceil(together / (listeners + {_PRIOR_LISTENERS}) / {_SCORE_PRECISION}) AS strength"
    return look_up(transitions_df, listener_counts_df, "artist_name").selectExpr(
        "artist_name", "target", strength_sql
    )


def _get_popular_unheard_artists(
    heard_df: DataFrame, popular_df: DataFrame, limit: int
) -> DataFrame:
    """Return at least the ``limit`` most popular artists that each listener has not heard."""
    users_df = heard_df.selectExpr("user_id", "0 AS list").distinct()
    unheard_df = get_first_unheard_artists(
        popular_df.withColumn("list", lit(0)), users_df, heard_df, limit
    )
    return unheard_df.selectExpr("user_id", "position", "artist_name", "0 AS score")
