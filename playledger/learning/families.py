"""Cluster tags into families using Louvain community detection on the tag co-occurrence graph.

The edge weight between two tags is the number of artists that have both. Nodes move to the
neighbouring community with the highest modularity gain. Each community is then collapsed into a
single node and the process repeats (Blondel, Guillaume, Lambiotte and Lefebvre, 2008). The
algorithm stops only when no merge of two communities would increase modularity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, xxhash64

from playledger.operators.enrich import get_tags_by_mbid
from playledger.operators.joins import join_in_blocks, look_up, set_signature
from playledger.session import (
    Snapshot,
    materialize,
    materialize_as_table,
    create_snapshot,
)

# Smaller modularity gains are treated as floating-point error.
_MIN_GAIN = 1e-12

# When a pass gains less than this, collapse the communities, since moving them whole converges faster.
_SLOW_GAIN_THRESHOLD = 0.01


def cluster_tags(artist_tags_df: DataFrame) -> DataFrame:
    """Return each tag with its ``artists`` count and ``family``, named after the family's first tag.

    Tags with identical artist sets start as a single node. An artist with many unique tags
    therefore adds one node rather than a quadratic number of tag pairs.
    """
    mbid_tags_df = materialize(get_tags_by_mbid(artist_tags_df))
    tags_df = materialize(
        mbid_tags_df.groupBy("tag").agg(
            expr("count(*) AS artists"),
            xxhash64(set_signature("artist_mbid")).alias("node"),
        )
    )
    artist_nodes_df = materialize(
        look_up(mbid_tags_df, tags_df, "tag").groupBy("artist_mbid", "node").count()
    )
    join_sides = artist_nodes_df.toDF(
        "artist_mbid", "node", "mine"
    ), artist_nodes_df.toDF("artist_mbid", "other", "theirs")
    pairs_df = join_in_blocks(*join_sides, "artist_mbid")
    edges_df = _sum_edge_weights(
        pairs_df.withColumn("weight", expr("mine * (theirs - int(node = other))"))
    )

    seeds = count()
    while (communities_df := _move_nodes(edges_df, seeds)) is not None:
        edges_df = _sum_edge_weights(
            _map_to_communities(
                _map_to_communities(edges_df, "node", communities_df),
                "other",
                communities_df,
            )
        )
        tags_df = _map_to_communities(tags_df, "node", communities_df)

    tags_df = materialize(tags_df)
    family_names_df = tags_df.groupBy("node").agg(expr("min(tag) AS family"))
    return look_up(tags_df, family_names_df, "node").select("tag", "artists", "family")


def _sum_edge_weights(edges_df: DataFrame) -> DataFrame:
    """Aggregate to one row per directed edge. A self-loop holds its node's internal weight."""
    summed_df = edges_df.groupBy("node", "other").agg(expr("sum(weight) AS weight"))
    return materialize_as_table(summed_df.filter("weight > 0"))


def _map_to_communities(
    df: DataFrame, column: str, communities_df: DataFrame
) -> DataFrame:
    """Replace the node ids in ``column`` with their community ids."""
    joined_df = look_up(df, communities_df.toDF(column, "family"), column)
    return joined_df.withColumn(column, coalesce("family", column)).drop("family")


def _move_nodes(edges_df: DataFrame, seeds: Iterator[int]) -> DataFrame | None:
    """Return ``(node, family)`` assignments that improve on singleton communities, or ``None``.

    Nodes move in parallel, so their moves can conflict. Each pass orders the communities by a
    seeded hash and only allows moves to a higher one, which prevents swaps. A pass that still
    fails to improve modularity is rolled back and retried with half as many nodes.
    """
    degrees_df = edges_df.groupBy("node").agg(expr("sum(weight) AS degree"))
    singletons = create_snapshot(
        degrees_df.withColumn("family", col("node")), total=F.sum("degree")
    )
    if not singletons.count:
        return None
    total_degree = singletons.measures["total"]
    current = initial = _evaluate_moves(
        edges_df, singletons.for_join(), total_degree, next(seeds)
    )
    sample_modulus = 1
    while current.measures["restless"]:
        seed = next(seeds)
        should_move = f"""xxhash64({seed}, choice) > xxhash64({seed}, family)
                    AND pmod(xxhash64(node, {seed}), {sample_modulus}) = 0"""
        moved_df = current.for_join().selectExpr(
            "node", "degree", f"IF({should_move}, choice, family) AS family"
        )
        candidate = _evaluate_moves(edges_df, moved_df, total_degree, seed + 1)
        gain = candidate.measures["modularity"] - current.measures["modularity"]
        if gain > _MIN_GAIN:
            current = candidate
        if gain < _SLOW_GAIN_THRESHOLD and current is not initial:
            break
        sample_modulus = (
            2 * sample_modulus
            if gain <= _MIN_GAIN and sample_modulus < current.measures["restless"]
            else 1
        )
    return None if current is initial else current.for_join().select("node", "family")


def _evaluate_moves(
    edges_df: DataFrame, nodes_df: DataFrame, total_degree: int, seed: int
) -> Snapshot:
    """Return a snapshot of the nodes with each one's best community as ``choice``.

    Its metrics are ``modularity`` and ``restless``, the number of nodes that would gain by moving.
    """
    volumes_df = nodes_df.groupBy(expr("family AS choice")).agg(
        expr("sum(degree) AS volume")
    )
    community_edges_df = look_up(
        edges_df, nodes_df.selectExpr("node AS other", "family AS choice"), "other"
    )
    weights_df = (
        community_edges_df.selectExpr(
            "node", "choice", "weight", "IF(node = other, weight, 0) AS loop"
        )
        .union(nodes_df.selectExpr("node", "family", "0", "0"))
        .groupBy("node", "choice")
        .agg(expr("sum(weight) AS weight"), expr("sum(loop) AS loop"))
    )
    is_current = "choice = family"
    gain_sql = f"(weight - loop - degree / {total_degree} * (volume - IF({is_current}, degree, 0))) / {total_degree}"
    sort_key_sql = f"struct({gain_sql} + IF({is_current}, {_MIN_GAIN}, 0), xxhash64({seed}, choice))"
    modularity_sql = f"IF({is_current}, (weight - degree / {total_degree} * volume) / {total_degree}, 0)"
    best_moves_df = (
        look_up(look_up(weights_df, volumes_df, "choice"), nodes_df, "node")
        .groupBy("node", "degree", "family")
        .agg(
            expr(f"max_by(choice, {sort_key_sql}) AS choice"),
            expr(f"sum({modularity_sql}) AS share"),
        )
    )
    movable_count = expr("count_if(choice <> family)")
    return create_snapshot(
        best_moves_df, as_table=True, modularity=F.sum("share"), restless=movable_count
    )
