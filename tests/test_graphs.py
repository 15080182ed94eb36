"""Tests that compare the graph algorithms with brute-force reference implementations."""

from collections import defaultdict
from itertools import count

import numpy as np
import pytest

from playledger.operators import graphs
from playledger.operators.centrality import page_rank
from playledger.plans import graphs as plans
from playledger.plans.genres_sql import TAG_COOCCURRENCE
from tests.support import assert_same_rows, query_duckdb, make_df, collect_sorted

LINKS_SQL = """SELECT DISTINCT artist_name, similar_artist_name FROM similar_artists
           WHERE artist_name <> similar_artist_name"""


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    return neighbours


def exact_page_rank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge})
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in set(edges):
        adjacency[node_index[target], node_index[source]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    teleport = (1 - damping) * np.ones(len(nodes)) / len(nodes)
    return dict(zip(nodes, np.linalg.solve(coefficients, teleport)))


def test_tag_distances(spark, any_tables):
    tags = [
        tag
        for (tag,) in query_duckdb(
            any_tables, "SELECT tag FROM artist_tags EXCEPT SELECT NULL"
        )
    ]
    neighbours = build_adjacency(query_duckdb(any_tables, TAG_COOCCURRENCE))
    visited = {tag: (0, None) for tag in tags if "metal" in tag.lower()}
    for hops in count(1):
        predecessors = {
            tag: neighbours[tag] & visited.keys() for tag in tags if tag not in visited
        }
        if not any(predecessors.values()):
            break
        visited.update(
            {
                tag: (hops, min(candidates))
                for tag, candidates in predecessors.items()
                if candidates
            }
        )

    expected = [(tag, *visited.get(tag, (None, None))) for tag in tags]
    assert_same_rows(
        collect_sorted(plans.genre_tag_distances(spark, any_tables)), expected
    )


def test_label_propagation(spark, any_tables):
    names_sql = """SELECT artist_name FROM artists UNION SELECT artist_name FROM similar_artists
                   UNION SELECT similar_artist_name FROM similar_artists EXCEPT SELECT NULL"""
    names = [name for (name,) in query_duckdb(any_tables, names_sql)]
    latest_labels = dict(
        query_duckdb(
            any_tables, "SELECT artist_name, is_metal FROM artists ORDER BY id"
        )
    )
    neighbours = build_adjacency(query_duckdb(any_tables, LINKS_SQL))
    labels = {
        name: (latest_labels[name], 0)
        for name in names
        if latest_labels.get(name) is not None
    }
    for step in count(1):
        votes_by_name = {
            name: [
                labels[neighbour][0]
                for neighbour in neighbours[name]
                if neighbour in labels
            ]
            for name in names
            if name not in labels
        }
        if not any(votes_by_name.values()):
            break
        labels.update(
            {
                name: (2 * sum(votes) > len(votes), step)
                for name, votes in votes_by_name.items()
                if votes
            }
        )

    expected = [(name, *labels.get(name, (None, None))) for name in names]
    assert_same_rows(
        collect_sorted(plans.spread_metal_label(spark, any_tables)), expected
    )


def test_labels_propagate_along_long_chain_and_ties_resolve_to_false(spark):
    artists = [
        {"artist_name": "n0", "is_metal": True},
        {"artist_name": "n22", "is_metal": False},
    ]
    chain = [
        {"artist_name": f"n{i}", "similar_artist_name": f"n{i + 1}"} for i in range(22)
    ]
    labels_df = graphs.propagate_labels(
        make_df(spark, "artists", artists), make_df(spark, "similar_artists", chain)
    )
    assert_same_rows(
        collect_sorted(labels_df),
        [(f"n{i}", i < 11, min(i, 22 - i)) for i in range(23)],
    )


def test_identity_groups(spark, any_tables):
    tables = ("plays", "artists", "artist_tags")
    pairs_sql = " UNION ".join(
        f"SELECT artist_mbid, artist_name FROM {table}" for table in tables
    )
    groups = {}
    for row in query_duckdb(any_tables, pairs_sql):
        nodes = [
            (node_type, value)
            for node_type, value in zip(("mbid", "name"), row)
            if value
        ]
        merged = set(nodes).union(*(groups.get(node, ()) for node in nodes))
        groups.update(dict.fromkeys(merged, merged))

    expected = [
        (*node, ":".join(min(group)), len(group)) for node, group in groups.items()
    ]
    assert_same_rows(
        collect_sorted(plans.artist_identity_groups(spark, any_tables)), expected
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    size = 100_000
    chain = spark.range(size - 1).selectExpr("id AS source", "id + 1 AS target")
    star = spark.range(size + 1, 2 * size).selectExpr(
        f"{size}L AS source", "id AS target"
    )
    nodes = spark.range(2 * size + 1).toDF("node")
    components = graphs.connected_components(nodes, chain.union(star))
    assert collect_sorted(components.groupBy("component").count(), "count") == [
        (1,),
        (size,),
        (size,),
    ]


def test_page_rank(spark, any_tables):
    scores = dict(collect_sorted(plans.similar_artist_rank(spark, any_tables)))
    assert scores == pytest.approx(
        exact_page_rank(query_duckdb(any_tables, LINKS_SQL)), rel=1e-3
    )
    assert not scores or sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize(
    "links",
    [
        [("a", "b"), ("b", "a")],
        [("hub", f"n{i}") for i in range(20)]
        + [("n0", "hub"), ("n1", "n2"), ("n1", "n2")],
        [(f"n{i}", f"n{(i + 1) % 13}") for i in range(13)] + [("tail", "n0")],
    ],
    ids=["pair", "sharded hub", "slowly mixing ring"],
)
def test_page_rank_on_edge_case_topologies(spark, links):
    ranks_df = page_rank(
        spark.createDataFrame(links, "source string, target string"), shard_size=4
    )
    assert dict(collect_sorted(ranks_df)) == pytest.approx(
        exact_page_rank(links), rel=1e-3
    )
