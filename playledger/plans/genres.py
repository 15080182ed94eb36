"""Queries for genre vocabularies and the labels and charts derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.jobs import genres as jobs
from playledger.operators import charts, genres
from playledger.operators.genres import DEFAULT_KEYWORD
from playledger.plans.inputs import load_distinct_plays, load_parsed_feed
from playledger.sources import responses as feeds
from playledger.sources.store import read_table, table_path, create_shallow_clone


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered pairs of tags that share an artist: the graph used to build vocabularies."""
    return genres.build_tag_pairs(read_table(spark, data_dir, "artist_tags"))


def build_genre_vocabulary(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Build a vocabulary by expanding a keyword two hops through the tag co-occurrence graph."""
    store = create_shallow_clone(spark, data_dir, "artist_tags")
    jobs.build_vocabulary(spark, store, keyword)
    return _read_stored_vocabulary(spark, store)


def correct_genre_vocabulary(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Return the vocabulary after applying the manual tag overrides, with one row per tag."""
    store = create_shallow_clone(spark, data_dir, "artist_tags")
    jobs.build_vocabulary(spark, store, keyword)
    jobs.correct_vocabulary(
        spark, store, table_path(data_dir, "tag_overrides"), keyword
    )
    return _read_stored_vocabulary(spark, store)


def label_artists(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Return every artist row with its stored label and the one from the corrected vocabulary."""
    store = create_shallow_clone(spark, data_dir, "artists", "artist_tags")
    return jobs.label_artists(
        spark, store, keyword, table_path(data_dir, "tag_overrides")
    )


def similar_tag_vocabulary(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Build a vocabulary from the API's similar-tag links, followed in both directions."""
    links = feeds.extract_similar_tag_links(
        load_parsed_feed(spark, data_dir, feeds.TAGS_FEED)
    )
    return genres.build_vocabulary_from_links(
        read_table(spark, data_dir, "artist_tags"), links, keyword
    )


def genre_tag_review(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Return each first-hop tag's support and affected plays, for manual review."""
    tables = (
        read_table(spark, data_dir, name) for name in ("artist_tags", "tag_overrides")
    )
    return genres.build_review_sheet(
        *tables, load_distinct_plays(spark, data_dir, "artist_name"), keyword
    )


def relabelled_plays_monthly(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Return how monthly genre counts would change with labels from the corrected vocabulary."""
    table_names = ("artists", "artist_tags", "tag_overrides")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    relabelled = genres.label_from_keyword(*tables, keyword)
    return charts.label_changes_monthly(
        load_distinct_plays(spark, data_dir, "artist_mbid"), relabelled
    )


def _read_stored_vocabulary(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, "genre_tags").select("tag", "source", "active")
