"""Per-listener reports computed from distinct timestamped plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.jobs import panels
from playledger.operators import listeners, profiles, sequence
from playledger.operators.enrich import with_duration
from playledger.operators.suggestions import suggest_similar_artists
from playledger.plans.inputs import (
    DEFAULT_ARTIST,
    load_distinct_plays,
    load_parsed_feed,
)
from playledger.session import new_scratch_path
from playledger.sources import responses as feeds
from playledger.sources.store import read_table


def play_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play with the previous and next artist in its listener's history."""
    plays = load_distinct_plays(spark, data_dir, "artist_name", "track_name")
    return sequence.with_neighbours(plays).select(
        "user_id",
        "position",
        "time_utc",
        "artist_name",
        "track_name",
        "prev_artist",
        "next_artist",
    )


def listening_sessions(
    spark: SparkSession, data_dir: str, gap: int = 1800
) -> DataFrame:
    """Sessionize each listener's plays, splitting on inactivity longer than ``gap`` seconds."""
    plays = load_distinct_plays(spark, data_dir, "artist_name", "track_mbid")
    return sequence.sessionize_plays(
        with_duration(plays, read_table(spark, data_dir, "tracks")), gap
    )


def listener_track_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play count and listening time per listener and track."""
    play_counts = listeners.count_track_plays(
        load_distinct_plays(spark, data_dir, "track_mbid")
    )
    counts_with_duration = with_duration(
        play_counts, read_table(spark, data_dir, "tracks")
    )
    return listeners.with_listen_duration(counts_with_duration).drop("last_utc")


def listener_year_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly plays, hours, artists, new artists, top artist and genre share per listener."""
    plays = load_distinct_plays(
        spark, data_dir, "artist_name", "artist_mbid", "track_mbid"
    )
    artists = read_table(spark, data_dir, "artists")
    tracks = read_table(spark, data_dir, "tracks")
    return listeners.build_year_review(plays, artists, tracks)


def similar_artist_suggestions(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Suggest unheard artists for each listener using the ``similar_artists`` table."""
    plays = load_distinct_plays(spark, data_dir, "artist_name")
    return suggest_similar_artists(
        plays, read_table(spark, data_dir, "similar_artists"), limit
    )


def unheard_top_tracks(
    spark: SparkSession, data_dir: str, favourites: int = 10
) -> DataFrame:
    """Return the top tracks that each listener has never played by their favourite artists."""
    plays = load_distinct_plays(spark, data_dir, "artist_name", "track_name")
    top_tracks = feeds.top_tracks(
        load_parsed_feed(spark, data_dir, feeds.TOP_TRACKS_FEED)
    )
    return listeners.find_unheard_top_tracks(plays, top_tracks, favourites)


def listener_dashboards(
    spark: SparkSession,
    data_dir: str,
    artist: str = DEFAULT_ARTIST,
    listeners: list[int] | None = None,
) -> DataFrame:
    """Build the artist, genre and year dashboards and the monthly top track for each listener."""
    return panels.listener_dashboards(
        spark, data_dir, artist, new_scratch_path(spark), listeners
    )


def listener_taste_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each listener's artists by obscurity, formation year and place of origin."""
    plays = load_distinct_plays(spark, data_dir, "artist_mbid")
    return profiles.build_taste_profiles(plays, read_table(spark, data_dir, "artists"))
