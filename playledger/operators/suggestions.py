"""Recommend artists that a listener has not played.

``user_artists`` has one row for each ``(user_id, artist_name)`` in the play history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from playledger.operators.joins import look_up
from playledger.operators.ranking import get_top_n_per_group, with_position_in_group
from playledger.session import (
    materialize,
    materialize_as_table,
    run_concurrently,
    create_snapshot,
)

_CANDIDATE_KEY = ["user_id", "target"]
_DEPTH_GROWTH_FACTOR = 8


def suggest_similar_artists(
    plays: DataFrame, similar_artists: DataFrame, limit: int
) -> DataFrame:
    """Recommend unheard artists, scored by the listener's plays of artists that link to them."""
    valid_plays = plays.filter("artist_name IS NOT NULL")
    user_artists = valid_plays.groupBy("user_id", "artist_name").agg(
        expr("count(*) AS weight")
    )
    links = similar_artists.selectExpr(
        "artist_name", "similar_artist_name target", "1L strength"
    )
    return rank_unheard_artists(user_artists, links.dropna().distinct(), limit)


def rank_unheard_artists(
    user_artists: DataFrame, links: DataFrame, limit: int
) -> DataFrame:
    """Return each listener's exact top ``limit`` unheard artists, with ``position`` and ``score``.

    ``links`` has columns ``(artist_name, target, strength)``. A target's score is the sum of
    ``weight * strength`` over the played artists that link to it; both are positive integers.

    Joining all links of a high-degree artist to all its listeners would be quadratic. Instead,
    links are scanned in descending order of strength until a listener's ``limit``-th score beats
    the upper bound on what the unscanned links could add up to (the threshold algorithm of Fagin,
    Lotem and Naor, PODS 2001).
    """
    link_order = [desc("strength"), "target"]
    pending, links = run_concurrently(
        user_artists.sparkSession,
        lambda: create_snapshot(user_artists, as_table=True),
        lambda: materialize_as_table(
            with_position_in_group(links, "artist_name", link_order)
        ),
    )
    depth, all_scores = 4 * limit, None
    while all_scores is None or pending.count:
        converged_users, scores = _score_to_depth(pending.rows, links, depth, limit)
        all_scores = scores if all_scores is None else all_scores.union(scores)
        pending = create_snapshot(
            look_up(pending.rows, converged_users, "user_id", "left_anti"),
            as_table=True,
        )
        depth *= _DEPTH_GROWTH_FACTOR
    return _get_top_candidates(all_scores, limit).selectExpr(
        "user_id", "position", "target AS artist_name", "score"
    )


def get_first_unheard_artists(
    ranked_lists: DataFrame, user_lists: DataFrame, user_artists: DataFrame, limit: int
) -> DataFrame:
    """Return at least the first ``limit`` unheard artists for each listener and assigned list.

    ``ranked_lists`` has columns ``(list, position, artist_name)`` and ``user_lists`` has
    ``(user_id, list)``. A run of unheard artists starts at position 1 or directly after a played
    artist. Only the first ``limit`` positions of the first ``limit`` runs are checked, regardless
    of the size of the list or the listener's history.
    """
    position_key = ["user_id", "list", "position"]
    played_positions = materialize(
        look_up(user_artists, ranked_lists, "artist_name", "inner").select(
            *position_key
        )
    )
    run_starts = (
        user_lists.selectExpr("user_id", "list", "1L AS position")
        .union(played_positions.selectExpr("user_id", "list", "position + 1"))
        .join(played_positions, position_key, "left_anti")
        .withColumnRenamed("position", "start")
    )
    unheard_positions = (
        get_top_n_per_group(run_starts, ["user_id", "list"], ["start"], limit)
        .selectExpr(
            "user_id",
            "list",
            f"explode(sequence(start, start + {limit - 1})) AS position",
        )
        .distinct()
        .join(played_positions, position_key, "left_anti")
    )
    return look_up(
        unheard_positions, ranked_lists, ["position", "list"], "inner"
    ).select(*position_key, "artist_name")


def _get_top_candidates(scores: DataFrame, limit: int) -> DataFrame:
    return get_top_n_per_group(scores, ["user_id"], [desc("score"), "target"], limit)


def _score_to_depth(
    user_artists: DataFrame, links: DataFrame, depth: int, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Scan the top ``depth`` links per artist.

    Return the listeners who meet the stopping condition and the exact scores of their candidates.
    """
    first_unscanned = links.filter(col("position") == depth + 1)
    frontier = first_unscanned.selectExpr(
        "artist_name", "strength AS unread", "target AS next_target"
    )
    user_frontier = look_up(user_artists, frontier, "artist_name")
    partial_scores = materialize_as_table(
        look_up(
            user_frontier,
            links.filter(col("position") <= depth),
            "artist_name",
            "inner",
        )
        .groupBy(*_CANDIDATE_KEY)
        .agg(
            expr("sum(weight * strength) AS score"),
            expr("sum(weight * unread) AS ruled_out"),
        )
        .join(
            user_artists.selectExpr("user_id", "artist_name AS target"),
            _CANDIDATE_KEY,
            "left_anti",
        )
    )

    # ``reach`` is the upper bound on an unseen target's score, attainable only if its name is >= ``after``.
    upper_bounds = user_frontier.groupBy("user_id").agg(
        expr("sum(weight * unread) AS reach"), expr("max(next_target) AS after")
    )
    cutoff = _get_top_candidates(partial_scores, limit).filter(col("position") == limit)
    converged_users = materialize_as_table(
        upper_bounds.join(
            cutoff.selectExpr("user_id", "score bar", "target last"), "user_id", "left"
        )
        .filter("reach IS NULL OR bar > reach OR (bar = reach AND last < after)")
        .selectExpr("user_id", "coalesce(bar, 0) - coalesce(reach, 0) AS needed")
    )
    candidates = look_up(partial_scores, converged_users, "user_id", "inner")
    candidates = candidates.filter("score - coalesce(ruled_out, 0) >= needed")

    partially_scanned = user_frontier.filter("unread IS NOT NULL").select(
        "user_id", "artist_name", "weight"
    )
    probes = look_up(candidates, partially_scanned, "user_id", "inner")
    remaining_links = look_up(
        probes, links.filter(f"position > {depth}"), ["artist_name", "target"], "inner"
    )
    contributions = candidates.select(*_CANDIDATE_KEY, "score").union(
        remaining_links.selectExpr(*_CANDIDATE_KEY, "weight * strength")
    )
    return converged_users, contributions.groupBy(*_CANDIDATE_KEY).agg(
        expr("sum(score) AS score")
    )
