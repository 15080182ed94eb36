"""Iterative algorithms on the tag and artist graphs that run until convergence.

Each iteration is a few joins and aggregates, and is materialized to truncate the lineage. Messages
are partially aggregated before the shuffle, so high-degree nodes do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from playledger.functions.text import contains_ignoring_case
from playledger.operators.genres import get_artist_key_tags
from playledger.operators.joins import look_up
from playledger.session import (
    Snapshot,
    materialize,
    materialize_as_table,
    create_snapshot,
)

# BFS layers are unioned and materialized once they exceed this count, to keep query plans small.
_MAX_LAYERS = 8


def build_artist_edges(similar_artists: DataFrame) -> DataFrame:
    """Return ``(source, target)`` similarity edges, dropping self-loops but keeping duplicates."""
    edges = similar_artists.selectExpr(
        "artist_name AS source", "similar_artist_name AS target"
    )
    return edges.filter("source <> target")


def compute_tag_distances(artist_tags: DataFrame, keyword: str) -> DataFrame:
    """Compute each tag's distance in ``hops`` from the nearest tag containing ``keyword``.

    ``via`` is the tag's predecessor on a shortest path, with ties broken by name. Both columns are
    null for tags that are unreachable through shared artists.
    """

    def find_cooccurring_tags(edges: DataFrame, frontier: DataFrame) -> DataFrame:
        reached_artists = (
            edges.join(frontier, "tag").groupBy("holder").agg(expr("min(tag) AS via"))
        )
        candidates = look_up(edges, reached_artists, "holder", "inner")
        return candidates.groupBy("tag").agg(expr("min(via) AS via"))

    tags = artist_tags.select("tag").dropna().distinct()
    seed_tags = tags.filter(contains_ignoring_case("tag", keyword))
    seeds = seed_tags.selectExpr("tag", "CAST(NULL AS STRING) AS via")
    distances = _breadth_first_search(
        get_artist_key_tags(artist_tags), seeds, find_cooccurring_tags, "tag", "hops"
    )
    return tags.join(distances, "tag", "left").select("tag", "hops", "via")


def propagate_labels(artists: DataFrame, similar_artists: DataFrame) -> DataFrame:
    """Propagate ``is_metal`` breadth-first to unlabelled artists by majority vote of neighbours.

    Ties resolve to false. ``set_in_round`` is the distance to the nearest manually labelled artist.
    """
    undirected_expr = (
        "stack(2, source, target, target, source) AS (artist_name, neighbour)"
    )
    undirected_edges = (
        build_artist_edges(similar_artists).selectExpr(undirected_expr).distinct()
    )

    def label_by_majority(edges: DataFrame, frontier: DataFrame) -> DataFrame:
        return (
            edges.join(frontier, "artist_name")
            .groupBy(expr("neighbour AS artist_name"))
            .agg(expr("2 * count_if(is_metal) > count(*) AS is_metal"))
        )

    manual_labels = artists.groupBy("artist_name").agg(
        expr("max_by(is_metal, id) AS is_metal")
    )
    labels = _breadth_first_search(
        undirected_edges,
        manual_labels.dropna(),
        label_by_majority,
        "artist_name",
        "set_in_round",
    )
    linked_names = similar_artists.selectExpr(
        "explode(array(artist_name, similar_artist_name))"
    )
    all_names = artists.select("artist_name").union(linked_names).dropna().distinct()
    return all_names.join(labels, "artist_name", "left")


def resolve_artist_identities(*tables: DataFrame) -> DataFrame:
    """Group the artist mbids and names that are transitively linked by rows in ``tables``."""
    endpoint_exprs = (
        "'mbid:' || nullif(artist_mbid, '') AS source",
        "'name:' || nullif(artist_name, '') AS target",
    )
    identifiers = _union_all(
        [table.select("artist_mbid", "artist_name") for table in tables]
    )
    edges = materialize(identifiers.distinct().selectExpr(*endpoint_exprs))
    nodes = (
        edges.selectExpr("explode(array(source, target)) AS node").dropna().distinct()
    )
    components = materialize(connected_components(nodes, edges.dropna()))
    groups = components.groupBy("component").agg(
        expr("min(node) AS group_key"), expr("count(*) AS group_size")
    )
    return look_up(components, groups, "component").selectExpr(
        "split(node, ':', 2)[0] AS kind",
        "split(node, ':', 2)[1] AS value",
        "group_key",
        "group_size",
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a graph of undirected ``(source, target)`` edges.

    Uses randomised contraction: each node is mapped to the member of its neighbourhood with the
    lowest hash, and the resulting self-loops are dropped. Reseeding the hash in each iteration
    shrinks any graph by a constant factor, so even a long chain converges in a logarithmic number
    of iterations (Bögeholz, Brand and Todor, ICDE 2020).
    """
    mappings: list[Snapshot] = []
    for iteration in count():
        candidates = edges.selectExpr(
            "explode(array(source, target)) AS node",
            f"""least(struct(xxhash64({iteration}, source) AS lot, source AS node),
                      struct(xxhash64({iteration}, target) AS lot, target AS node)) AS offer""",
        )
        mapping = create_snapshot(
            candidates.groupBy("node").agg(expr("min(offer).node AS component"))
        )
        if mapping.count == 0:
            break
        mappings.append(mapping)
        edges = materialize_as_table(
            _remap_nodes(
                _remap_nodes(edges, "source", mapping.for_join()),
                "target",
                mapping.for_join(),
            )
            .filter("source <> target")
            .selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            )
            .distinct()
        )

    # Compose the mappings starting from the last (smallest), so each large one is joined only once.
    layers = [
        nodes.selectExpr("node", "node AS component"),
        *(mapping.rows for mapping in mappings),
    ]
    return reduce(
        lambda acc, layer: _remap_nodes(layer, "component", acc), reversed(layers)
    )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component in ``mapping``, if it has one."""
    lookup = mapping.select("node", "component").toDF(column, "moved_to")
    remapped = look_up(df, lookup, column).withColumn(
        column, coalesce("moved_to", column)
    )
    return remapped.select(*df.columns)


def _breadth_first_search(
    edges: DataFrame,
    seeds: DataFrame,
    expand_frontier: Callable[[DataFrame, DataFrame], DataFrame],
    key: str,
    distance_col: str,
) -> DataFrame:
    """Return every node reachable from ``seeds`` in an undirected graph, with its distance.

    ``expand_frontier(edges, frontier)`` returns one row per neighbour of the frontier. A neighbour
    can only be in the previous, current or next layer, so older layers need no visited check.
    While the edge set is large, the edges of each completed layer are pruned. The first few layers
    remove most of them, which makes the long tail of small iterations cheap.
    """
    remaining_edges = create_snapshot(edges)
    recent_layers = [create_snapshot(seeds)]
    layers = [recent_layers[0].rows.withColumn(distance_col, lit(0))]
    for depth in count(1):
        frontier = recent_layers[-1]
        next_layer = expand_frontier(remaining_edges.rows, frontier.for_join())
        for layer in recent_layers:
            next_layer = next_layer.join(layer.for_join(), key, "left_anti")
        recent_layers = [frontier, create_snapshot(next_layer)]
        if recent_layers[-1].count == 0:
            break
        layers.append(recent_layers[-1].rows.withColumn(distance_col, lit(depth)))
        if len(layers) > _MAX_LAYERS:
            layers = [materialize(_union_all(layers))]
        if not remaining_edges.is_small():
            remaining_edges = create_snapshot(
                remaining_edges.rows.join(frontier.for_join(), key, "left_anti")
            )
    return _union_all(layers)


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
