"""Find artists and tracks missing from the metadata tables and resolve them from API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from playledger.functions.text import blank_to_null
from playledger.operators.joins import look_up, with_match_flag, anti_join
from playledger.operators.plays import nullify_empty_mbids
from playledger.session import materialize


def find_unresearched_artists(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Return played artists with no match in ``artists`` by either mbid or name.

    Plays without a timestamp are included.
    """
    played_artists = plays.select(
        blank_to_null("artist_mbid"), "artist_name"
    ).distinct()
    return anti_join(
        anti_join(played_artists, artists, "artist_mbid"), artists, "artist_name"
    )


def find_unresearched_tracks(
    plays: DataFrame, tracks: DataFrame, *name_cols: str
) -> DataFrame:
    """Return played track mbids missing from ``tracks``, distinct by mbid and ``name_cols``."""
    played_tracks = (
        plays.filter("track_mbid <> ''").select("track_mbid", *name_cols).distinct()
    )
    return anti_join(played_tracks, tracks, "track_mbid")


def resolve_artists(
    plays: DataFrame, artists: DataFrame, responses: DataFrame
) -> DataFrame:
    """Join each unresearched artist to its API response and assign a ``status``.

    - ``unanswered``: no response identifies an artist.
    - ``known``: the returned mbid (or name, if there is no mbid) is already in ``artists``.
    - ``added``: the latest of the remaining responses that return the same artist.
    - ``repeat``: an older duplicate of an ``added`` response.
    """
    unresearched = find_unresearched_artists(plays, artists).toDF(
        "wanted_mbid", "wanted_name"
    )
    join_condition = expr(
        "wanted_mbid <=> requested_mbid AND wanted_name <=> requested_name"
    )
    joined = (
        unresearched.join(responses, join_condition, "left")
        .drop("requested_mbid", "requested_name")
        .withColumnsRenamed(
            {"wanted_mbid": "requested_mbid", "wanted_name": "requested_name"}
        )
    )
    joined = with_match_flag(joined, artists, "artist_mbid", "mbid_known")
    joined = with_match_flag(joined, artists, "artist_name", "name_known")
    status = expr(
        """CASE WHEN artist_mbid IS NULL AND artist_name IS NULL THEN 'unanswered'
                WHEN IF(artist_mbid IS NULL, name_known, mbid_known) THEN 'known' END"""
    )
    classified = materialize(joined.withColumn("status", status))

    latest_responses = (
        classified.filter("status IS NULL")
        .groupBy("artist_mbid", "artist_name")
        .agg(expr("max(response_id) AS response_id"))
    )
    return with_match_flag(
        classified, latest_responses, "response_id", "is_newest"
    ).selectExpr(
        *responses.columns,
        "coalesce(status, IF(is_newest, 'added', 'repeat')) AS status",
    )


def fill_artist_ids(plays: DataFrame, resolved_ids: DataFrame) -> DataFrame:
    """Backfill missing artist mbids from ``resolved_mbid``, joining on the exact artist name.

    ``filled`` flags the backfilled rows. An existing mbid is never overwritten.
    """
    return look_up(nullify_empty_mbids(plays), resolved_ids, "artist_name").select(
        *(
            (
                coalesce(name, "resolved_mbid").alias(name)
                if name == "artist_mbid"
                else name
            )
            for name in plays.columns
        ),
        expr("artist_mbid IS NULL AND resolved_mbid IS NOT NULL AS filled"),
    )


def get_artist_spellings(plays: DataFrame) -> DataFrame:
    """Return the distinct names and the most frequently played name for each artist mbid."""
    return (
        plays.filter("artist_mbid IS NOT NULL AND artist_name IS NOT NULL")
        .groupBy("artist_mbid", "artist_name")
        .agg(expr("count(*) AS plays"))
        .groupBy("artist_mbid")
        .agg(
            expr("count(*) AS spellings"),
            expr("array_join(sort_array(collect_list(artist_name)), ' | ') AS names"),
            expr("min(struct(-plays, artist_name)).artist_name AS usual_name"),
        )
    )
