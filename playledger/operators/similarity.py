"""Set similarity join on listeners' artists, using prefix filtering to avoid comparing all pairs.

Identical sets are deduplicated first, and each set's artists are sorted by ascending frequency.
Two sets with a Jaccard similarity of at least ``t`` must share an artist within the first ``1 - t``
of both, at a position that leaves room for the rest of the overlap (Xiao, Wang, Lin and Yu,
WWW 2008). Only sets that share such a rare artist become candidates, so popular artists do not
inflate the join. Every candidate is verified against the full sets, with no false negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least

from playledger.operators.joins import join_in_blocks, look_up, set_signature
from playledger.operators.plays import filter_valid_timestamps
from playledger.operators.ranking import with_position_in_group
from playledger.session import materialize

# Prevents floating-point error in the bounds from pruning a pair exactly at the threshold.
_EPSILON = 1e-9


def find_similar_listeners(
    plays: DataFrame, threshold: float = 0.5, min_artists: int = 10
) -> DataFrame:
    """Return exact ``(user_a, user_b, shared_artists, jaccard)`` rows for similar listeners."""
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    user_artists = materialize(
        filter_valid_timestamps(plays)
        .select("user_id", "artist_name")
        .dropna()
        .distinct()
    )
    listeners = (
        user_artists.groupBy("user_id")
        .agg(expr("count(*) AS size"), set_signature("artist_name").alias("signature"))
        .filter(col("size") >= min_artists)
    )
    set_ids = listeners.groupBy("signature").agg(expr("min(user_id) AS set_id"))
    members = materialize(look_up(listeners, set_ids, "signature").drop("signature"))
    distinct_sets = members.filter("user_id = set_id")
    set_items = materialize(
        look_up(user_artists, distinct_sets, "user_id", "inner").drop("user_id")
    )

    similar_pairs = _verify_candidate_pairs(
        _generate_candidate_pairs(set_items, threshold - _EPSILON), set_items, threshold
    )
    self_pairs = distinct_sets.selectExpr("set_id", "set_id", "size", "1D")
    left_members = members.selectExpr("set_id AS set_a", "user_id AS one")
    left_expanded = materialize(
        look_up(similar_pairs.union(self_pairs), left_members, "set_a", "inner")
    )
    return (
        join_in_blocks(
            left_expanded, members.selectExpr("set_id set_b", "user_id other"), "set_b"
        )
        .filter("set_a <> set_b OR one < other")
        .selectExpr(
            "least(one, other) user_a",
            "greatest(one, other) user_b",
            "shared_artists",
            "jaccard",
        )
    )


def _generate_candidate_pairs(set_items: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs of sets that pass the prefix and positional filters."""
    artist_frequencies = set_items.groupBy("artist_name").agg(
        expr("count(*) AS audience")
    )
    frequency_order = ["audience", "artist_name"]
    prefixes = materialize(
        with_position_in_group(
            look_up(set_items, artist_frequencies, "artist_name"),
            "set_id",
            frequency_order,
        )
        .selectExpr("artist_name", "set_id", "size", "size - position + 1 AS remaining")
        .filter(col("remaining") >= threshold * col("size"))
    )
    overlap_ratio = threshold / (1 + threshold)
    # The smaller set needs at least as much overlap as with an equal-sized set, so a shorter prefix suffices.
    short_prefixes = prefixes.filter(
        col("remaining") >= 2 * overlap_ratio * col("size")
    )
    smaller = short_prefixes.toDF("artist_name", "set_a", "size_a", "remaining_a")
    larger = prefixes.toDF("artist_name", "set_b", "size_b", "remaining_b")
    return (
        join_in_blocks(smaller, larger, "artist_name")
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(
            least("remaining_a", "remaining_b")
            >= overlap_ratio * expr("size_a + size_b")
        )
        .selectExpr("set_a", "set_b", "size_a + size_b AS sizes")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, set_items: DataFrame, threshold: float
) -> DataFrame:
    smaller_set_items = look_up(
        candidates, set_items.selectExpr("set_id set_a", "artist_name"), "set_a"
    )
    return (
        smaller_set_items.join(
            set_items.selectExpr("set_id set_b", "artist_name"),
            ["set_b", "artist_name"],
        )
        .groupBy("set_a", "set_b", "sizes")
        .agg(expr("count(*) AS shared_artists"))
        .withColumn("jaccard", expr("shared_artists / (sizes - shared_artists)"))
        .filter(col("jaccard") >= threshold)
        .drop("sizes")
    )
