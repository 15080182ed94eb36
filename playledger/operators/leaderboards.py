"""Rankings of tracks, artists and albums.

``plays`` must be timestamped and deduplicated. If ``tracks`` is ``None``, they must also have a
``duration`` column. Entries are grouped by exact name, and ties are broken by name, ascending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, expr

from playledger.functions.calendar import epoch_to_year
from playledger.functions.measures import hours, format_duration
from playledger.operators.enrich import (
    count_recordings,
    aggregate_listening_time,
    listening_time_aggregates,
)
from playledger.operators.plays import filter_valid_timestamps
from playledger.operators.ranking import (
    build_leaderboard,
    get_top_n_per_group,
    with_position_in_group,
)


def listening_years(plays: DataFrame) -> DataFrame:
    """Return the distinct years with at least one play."""
    return filter_valid_timestamps(plays).select(epoch_to_year()).distinct()


def track_totals(plays: DataFrame, tracks: DataFrame | None) -> DataFrame:
    """Aggregate ``plays``, ``milliseconds`` and ``length`` per track name.

    Recordings that share a name are merged. ``length`` comes from the latest play with a duration.
    """
    return (
        count_recordings(plays.filter("track_name IS NOT NULL"), tracks, "track_name")
        .groupBy("track_name")
        .agg(*listening_time_aggregates(), latest_track_length())
    )


def latest_track_length() -> Column:
    """Aggregate recording counts into the ``length`` of the latest play with a duration."""
    latest_duration = expr(
        "max(IF(duration IS NULL, NULL, struct(last_utc, duration))).duration"
    )
    return format_duration(latest_duration).alias("length")


def rank_tracks_by_plays(plays: DataFrame, tracks: DataFrame | None) -> DataFrame:
    """Rank all track names by play count (``listens``)."""
    ranked = build_leaderboard(
        track_totals(plays, tracks).drop("milliseconds"), "plays", "track_name"
    )
    return ranked.selectExpr("position", "track_name", "plays AS listens", "length")


def rank_tracks_by_hours(plays: DataFrame, tracks: DataFrame | None) -> DataFrame:
    """Rank all track names by listening time."""
    ranked = build_leaderboard(
        track_totals(plays, tracks), "milliseconds", "track_name"
    )
    return ranked.select("position", "track_name", hours(col("milliseconds")), "length")


def rank_artists_by_plays(plays: DataFrame) -> DataFrame:
    """Rank all artist names by play count."""
    plays_with_artist = plays.filter("artist_name IS NOT NULL")
    play_counts = plays_with_artist.groupBy("artist_name").agg(
        expr("count(*) AS plays")
    )
    return build_leaderboard(play_counts, "plays", "artist_name").select(
        "position", "artist_name", "plays"
    )


def rank_artists_by_hours(plays: DataFrame, tracks: DataFrame | None) -> DataFrame:
    """Rank all artist names by listening time, with nulls last."""
    totals = aggregate_listening_time(
        plays.filter("artist_name IS NOT NULL"), tracks, "artist_name"
    )
    ranked = build_leaderboard(totals, "milliseconds", "artist_name")
    return ranked.select("position", "artist_name", hours(col("milliseconds")))


def rank_artists_by_year(plays: DataFrame, tracks: DataFrame | None) -> DataFrame:
    """Rank artists within each year, both by play count and by listening time."""
    plays_with_year = plays.filter("artist_name IS NOT NULL").withColumn(
        "yr", epoch_to_year()
    )
    ranked = aggregate_listening_time(plays_with_year, tracks, "yr", "artist_name")
    for measure_col, position_col in (
        ("plays", "plays_position"),
        ("milliseconds", "hours_position"),
    ):
        order = [desc_nulls_last(measure_col), "artist_name"]
        ranked = with_position_in_group(ranked, "yr", order, position_col)
    listening_hours = hours(col("milliseconds"))
    return ranked.select(
        "yr",
        "artist_name",
        "plays",
        listening_hours,
        "plays_position",
        "hours_position",
    )


def build_year_charts(
    plays: DataFrame, tracks: DataFrame | None, limit: int
) -> DataFrame:
    """Return the ``limit`` most played artists, albums and tracks per year, in a single pass."""
    plays_with_artist = plays.filter("artist_name <> ''")
    unpivot_expr = "stack(3, 'artist', NULL, 'album', album_name, 'track', track_name) AS (kind, title)"
    entries = (
        count_recordings(
            plays_with_artist,
            tracks,
            epoch_to_year(),
            "artist_name",
            "album_name",
            "track_name",
        )
        .selectExpr("yr", "artist_name", "plays", "duration", unpivot_expr)
        .filter("kind = 'artist' OR title <> ''")
        .groupBy("yr", "kind", "artist_name", "title")
        .agg(*listening_time_aggregates())
    )
    top_entries = get_top_n_per_group(
        entries, ["yr", "kind"], [desc("plays"), "artist_name", "title"], limit
    )
    listening_hours = hours(col("milliseconds"))
    return top_entries.select(
        "yr", "kind", "position", "artist_name", "title", "plays", listening_hours
    )
