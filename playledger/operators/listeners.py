"""Per-listener reports. ``plays`` must be timestamped and deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from playledger.functions.calendar import epoch_to_year
from playledger.functions.measures import hours, metalness
from playledger.operators.enrich import aggregate_listening_time, with_label
from playledger.operators.joins import look_up
from playledger.operators.ranking import get_top_n_per_group
from playledger.session import materialize


def count_track_plays(plays: DataFrame) -> DataFrame:
    """Aggregate ``my_playcount`` and ``last_utc`` per listener and track mbid."""
    return (
        plays.filter("track_mbid IS NOT NULL")
        .groupBy("user_id", "track_mbid")
        .agg(expr("count(*) AS my_playcount"), expr("max(time_utc) AS last_utc"))
    )


def with_listen_duration(play_counts: DataFrame) -> DataFrame:
    """Add ``my_listen_duration`` to :func:`count_track_plays` output enriched with ``duration``."""
    return play_counts.selectExpr(
        "user_id",
        "track_mbid",
        "my_playcount",
        "try_multiply(my_playcount, duration) AS my_listen_duration",
        "last_utc",
    )


def build_year_review(
    plays: DataFrame, artists: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Summarize each listener's years: plays, hours, artists, new artists, top artist, genre share."""
    group_keys = ("user_id", "yr", "artist_name")
    mbid_totals = aggregate_listening_time(
        plays.withColumn("yr", epoch_to_year()), tracks, *group_keys, "artist_mbid"
    )
    first_year = F.min("yr").over(Window.partitionBy("user_id", "artist_name"))
    top_artist_expr = (
        "min(IF(artist_name IS NULL, NULL, struct(-plays, artist_name))).artist_name"
    )
    return (
        with_label(mbid_totals, artists)
        .groupBy(*group_keys)
        .agg(
            expr("sum(plays) AS plays"),
            expr("sum(milliseconds) AS milliseconds"),
            expr("sum(IF(is_metal, plays, 0)) AS metal_plays"),
        )
        .withColumn("first_year", first_year)
        .groupBy("user_id", "yr")
        .agg(
            expr("sum(plays) AS plays"),
            hours(F.sum("milliseconds")),
            expr("count(artist_name) AS artists"),
            expr("count(IF(yr = first_year, artist_name, NULL)) AS new_artists"),
            expr(f"{top_artist_expr} AS top_artist"),
            metalness(F.sum("metal_plays"), F.sum("plays")),
        )
    )


def find_unheard_top_tracks(
    plays: DataFrame, top_tracks: DataFrame, artist_limit: int
) -> DataFrame:
    """Return the unplayed top tracks of each listener's ``artist_limit`` most played artists.

    Top tracks are taken from the latest response for each artist name.
    """
    track_key = ["user_id", "artist_name", "track_name"]
    track_counts = materialize(
        plays.filter("artist_name IS NOT NULL").groupBy(*track_key).count()
    )
    artist_counts = track_counts.groupBy("user_id", "artist_name").agg(
        expr("sum(count) AS artist_plays")
    )
    order = [desc("artist_plays"), "artist_name"]
    top_artists = get_top_n_per_group(artist_counts, ["user_id"], order, artist_limit)

    track_ranks = materialize(
        top_tracks.filter("artist_name IS NOT NULL")
        .groupBy("response_id", "artist_name", "track_name")
        .agg(expr("min(rank) AS rank"))
    )
    latest_responses = track_ranks.groupBy("artist_name").agg(
        expr("max(response_id) AS response_id")
    )
    latest_ranks = track_ranks.join(latest_responses, "response_id", "left_semi")
    candidates = look_up(top_artists, latest_ranks, "artist_name", "inner")
    return candidates.join(track_counts, track_key, "left_anti").select(
        *track_key, "rank", "artist_plays"
    )
