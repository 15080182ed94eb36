"""Queries that run iterative graph algorithms over tags and artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import graphs
from playledger.operators.centrality import page_rank
from playledger.operators.genres import DEFAULT_KEYWORD
from playledger.sources.store import read_table


def genre_tag_distances(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Compute each tag's distance from the genre keyword in the tag co-occurrence graph."""
    return graphs.compute_tag_distances(
        read_table(spark, data_dir, "artist_tags"), keyword
    )


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve artist identities by transitively grouping records that share an MBID or name."""
    table_names = ("plays", "artists", "artist_tags")
    return graphs.resolve_artist_identities(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def similar_artist_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank in the artist similarity graph."""
    edges = graphs.build_artist_edges(read_table(spark, data_dir, "similar_artists"))
    return page_rank(edges).toDF("artist_name", "score")


def spread_metal_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a genre flag to every artist name by propagating the manual labels."""
    table_names = ("artists", "similar_artists")
    return graphs.propagate_labels(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
