"""Rankings over deduplicated, timestamped plays across all listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playledger.operators import leaderboards, sequence
from playledger.operators.plays import filter_by_artist
from playledger.operators.ranking import build_leaderboard
from playledger.plans.inputs import (
    DEFAULT_ARTIST,
    DEFAULT_IMAGE_URL,
    DEFAULT_YEAR,
    load_distinct_plays,
)
from playledger.session import create_snapshot
from playledger.sources.store import read_table, scan_plays


def listening_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct years with plays, for the charts' year selector."""
    return leaderboards.listening_years(scan_plays(spark, data_dir))


def top_tracks_by_plays(
    spark: SparkSession, data_dir: str, artist: str = DEFAULT_ARTIST
) -> DataFrame:
    """Rank an artist's tracks by play count, including each track's duration."""
    plays_df = load_distinct_plays(
        spark, data_dir, "track_name", "track_mbid", artist=artist
    )
    return leaderboards.rank_tracks_by_plays(
        plays_df, read_table(spark, data_dir, "tracks")
    )


def top_tracks_by_hours(
    spark: SparkSession, data_dir: str, artist: str = DEFAULT_ARTIST
) -> DataFrame:
    """Rank an artist's tracks by listening time, including each track's duration."""
    plays_df = load_distinct_plays(
        spark, data_dir, "track_name", "track_mbid", artist=artist
    )
    return leaderboards.rank_tracks_by_hours(
        plays_df, read_table(spark, data_dir, "tracks")
    )


def top_artists_by_plays(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    url: str = DEFAULT_IMAGE_URL,
) -> DataFrame:
    """Rank artists by play count for ``year``. ``url`` is the image shown beside each artist."""
    ranked_df = leaderboards.rank_artists_by_plays(
        load_distinct_plays(spark, data_dir, "artist_name", year=year)
    )
    return ranked_df.select("position", "artist_name", lit(url).alias("url"), "plays")


def top_artists_by_hours(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Rank artists by listening time for ``year``."""
    plays_df = load_distinct_plays(
        spark, data_dir, "artist_name", "track_mbid", year=year
    )
    return leaderboards.rank_artists_by_hours(
        plays_df, read_table(spark, data_dir, "tracks")
    )


def year_charts(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the most played artists, albums and tracks for each year."""
    plays_df = load_distinct_plays(
        spark, data_dir, "artist_name", "album_name", "track_name", "track_mbid"
    )
    return leaderboards.build_year_charts(
        plays_df, read_table(spark, data_dir, "tracks"), limit
    )


def previous_artists(
    spark: SparkSession, data_dir: str, artist: str = DEFAULT_ARTIST
) -> DataFrame:
    """Rank the artists played immediately before ``artist``."""
    counts_df = sequence.played_before(
        _load_transitions_for_artist(spark, data_dir, artist), artist
    )
    return build_leaderboard(counts_df, "plays", "prev_artist").select(
        "position", "prev_artist", "plays"
    )


def next_artists(
    spark: SparkSession, data_dir: str, artist: str = DEFAULT_ARTIST
) -> DataFrame:
    """Rank the artists played immediately after ``artist``."""
    counts_df = sequence.played_after(
        _load_transitions_for_artist(spark, data_dir, artist), artist
    )
    return build_leaderboard(counts_df, "plays", "next_artist").select(
        "position", "next_artist", "plays"
    )


def artist_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transition counts and percentages for each ordered pair of artists."""
    return sequence.compute_transition_shares(
        sequence.artist_changes(scan_plays(spark, data_dir))
    )


def _load_transitions_for_artist(
    spark: SparkSession, data_dir: str, artist: str
) -> DataFrame:
    """Load transitions for ``artist``, prefiltering to the artist's listeners to reduce shuffle."""
    listeners_df = (
        filter_by_artist(scan_plays(spark, data_dir), artist)
        .select("user_id")
        .distinct()
    )
    plays_df = create_snapshot(listeners_df).thin(
        load_distinct_plays(spark, data_dir, "artist_name"), "user_id"
    )
    return sequence.find_transitions_for_artist(plays_df, artist)
