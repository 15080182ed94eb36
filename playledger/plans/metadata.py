"""Plans for ingesting raw API responses, finding missing metadata and previewing refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.jobs import metadata
from playledger.operators import research
from playledger.plans.inputs import load_distinct_plays, load_parsed_feed
from playledger.session import new_scratch_path
from playledger.sources import responses as feeds
from playledger.sources.quarantine import read_quarantine
from playledger.sources.store import (
    read_table,
    scan_plays,
    table_path,
    create_shallow_clone,
)


def ingest_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest valid response to each artist request into a typed row."""
    responses_path = table_path(data_dir, feeds.ARTISTS_FEED)
    return metadata.ingest_artists(spark, responses_path, new_scratch_path(spark))


def ingest_artist_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tags from the latest valid response to each artist request."""
    return feeds.extract_artist_tags(
        feeds.get_latest_artist_responses(
            load_parsed_feed(spark, data_dir, feeds.ARTISTS_FEED)
        )
    )


def ingest_similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract similar-artist links from the latest valid response to each artist request."""
    responses_df = feeds.get_latest_artist_responses(
        load_parsed_feed(spark, data_dir, feeds.ARTISTS_FEED)
    )
    return feeds.extract_similar_artists(responses_df)


def ingest_similar_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw tag responses and return the directed edges between similar tags."""
    store_path = new_scratch_path(spark)
    metadata.ingest_similar_tags(
        spark, table_path(data_dir, feeds.TAGS_FEED), store_path
    )
    return read_table(spark, store_path, "similar_tags").select("tag_a", "tag_b")


def ingest_artist_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw top-track responses and return each artist's top tracks."""
    responses_path = table_path(data_dir, feeds.TOP_TRACKS_FEED)
    return metadata.ingest_artist_top_tracks(
        spark, responses_path, new_scratch_path(spark)
    )


def landed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected documents from all five feeds, with reasons, so they can be refetched."""
    store_path = new_scratch_path(spark)
    metadata.validate_feeds(spark, data_dir, store_path)
    return read_quarantine(spark, store_path).drop("body")


def unresearched_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played artists that match no stored artist by mbid or name."""
    artists_df = read_table(spark, data_dir, "artists")
    return research.find_unresearched_artists(scan_plays(spark, data_dir), artists_df)


def unresearched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played tracks that have an mbid but no metadata, one row per name variant."""
    plays_df = scan_plays(spark, data_dir)
    tracks_df = read_table(spark, data_dir, "tracks")
    return research.find_unresearched_tracks(
        plays_df, tracks_df, "artist_name", "track_name"
    )


def refresh_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up metadata for unknown artists and return the status of each lookup."""
    store_path = create_shallow_clone(
        spark, data_dir, "plays", "artists", "artist_tags", "similar_artists"
    )
    return metadata.refresh_artists(
        spark, table_path(data_dir, feeds.ARTISTS_FEED), store_path
    )


def refresh_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up metadata for unknown tracks and return the inserted rows."""
    store_path = create_shallow_clone(spark, data_dir, "plays", "tracks")
    inserted_df = metadata.refresh_tracks(
        spark, table_path(data_dir, feeds.TRACKS_FEED), store_path
    )
    return inserted_df.drop("id", "created_date")


def artist_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name variants of each artist mbid, to find artists split across chart entries."""
    return research.get_artist_spellings(
        load_distinct_plays(spark, data_dir, "artist_mbid", "artist_name")
    )


def build_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each played album's name, artist, duration, and track, listener and play counts."""
    return metadata.build_albums(
        spark, create_shallow_clone(spark, data_dir, "plays", "tracks")
    )
