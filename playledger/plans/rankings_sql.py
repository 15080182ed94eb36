"""DuckDB SQL for the ranking plans."""

from playledger.plans.inputs_sql import (
    DISTINCT_PLAYS,
    HOURS,
    IS_DEFAULT_ARTIST,
    PLAY_FACTS,
    with_neighbours_sql,
)


def ranked_tracks_sql(relation: str, sort_expr: str, agg_expr: str) -> str:
    """Build a query ranking the default artist's tracks by ``sort_expr`` descending."""
    latest_duration = "first(duration ORDER BY time_utc DESC, duration DESC) FILTER (duration IS NOT NULL)"
    return f"""
        SELECT row_number() OVER (ORDER BY {sort_expr} DESC NULLS LAST, track_name) AS position,
               track_name, {agg_expr},
               CASE WHEN {latest_duration} >= 0
                    THEN printf('%d:%02d', {latest_duration} // 60000, {latest_duration} // 1000 % 60) END AS length
        FROM {relation} WHERE {IS_DEFAULT_ARTIST} AND track_name IS NOT NULL GROUP BY track_name"""


def ranked_neighbours_sql(relation: str, neighbour_column: str) -> str:
    """Build a query ranking artists played just before or after the default artist by play count."""
    return f"""
        SELECT row_number() OVER (ORDER BY count(*) DESC, {neighbour_column}) AS position, {neighbour_column},
               count(*) AS plays
        FROM {with_neighbours_sql(relation)} WHERE {IS_DEFAULT_ARTIST} AND {neighbour_column} <> artist_name
        GROUP BY {neighbour_column}"""


LISTENING_YEARS = f"SELECT DISTINCT yr FROM {PLAY_FACTS}"

TOP_TRACKS_BY_PLAYS = ranked_tracks_sql(PLAY_FACTS, "count(*)", "count(*) AS listens")

TOP_TRACKS_BY_HOURS = ranked_tracks_sql(
    PLAY_FACTS, "sum(duration)", f"{HOURS} AS hours"
)

PREVIOUS_ARTISTS = ranked_neighbours_sql(DISTINCT_PLAYS, "prev_artist")

NEXT_ARTISTS = ranked_neighbours_sql(DISTINCT_PLAYS, "next_artist")

TOP_ARTISTS_BY_PLAYS = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, artist_name) AS position, artist_name,
           'http://img.music.example/default.jpg' AS url, count(*) AS plays
    FROM {PLAY_FACTS} WHERE yr = 2014 AND artist_name IS NOT NULL GROUP BY artist_name"""

TOP_ARTISTS_BY_HOURS = f"""
    SELECT row_number() OVER (ORDER BY sum(duration) DESC NULLS LAST, artist_name) AS position,
           artist_name, {HOURS} AS hours
    FROM {PLAY_FACTS} WHERE yr = 2014 AND artist_name IS NOT NULL GROUP BY artist_name"""

YEAR_CHARTS = f"""
    WITH named AS (SELECT * FROM {PLAY_FACTS} WHERE artist_name <> ''),
    entries AS (
        SELECT *, 'artist' AS kind, NULL AS title FROM named
        UNION ALL SELECT *, 'album', album_name FROM named WHERE album_name <> ''
        UNION ALL SELECT *, 'track', track_name FROM named WHERE track_name <> '')
    SELECT yr, kind,
           row_number() OVER (PARTITION BY yr, kind
                              ORDER BY count(*) DESC, artist_name, title) AS position,
           artist_name, title, count(*) AS plays, {HOURS} AS hours
    FROM entries GROUP BY yr, kind, artist_name, title QUALIFY position <= 100"""

ARTIST_TRANSITIONS = f"""
    SELECT prev_artist AS from_artist, artist_name AS to_artist, count(*) AS changes,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY prev_artist) AS next_pct,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY artist_name) AS prev_pct
    FROM {with_neighbours_sql(DISTINCT_PLAYS)} WHERE prev_artist <> artist_name
    GROUP BY prev_artist, artist_name"""
