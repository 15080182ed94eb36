"""DuckDB SQL for the per-listener reports."""

from playledger.plans.charts_sql import METALNESS
from playledger.plans.inputs_sql import (
    DISTINCT_PLAYS,
    HOURS,
    LATEST_ARTISTS,
    PLAY_FACTS,
    most_frequent_sql,
    with_neighbours_sql,
)
from playledger.plans.metadata_sql import INGEST_ARTIST_TOP_TRACKS
from playledger.plans.panels_sql import all_panels_sql

_LISTENER_ARTIST_PLAYS = f"""(
    SELECT user_id, artist_name, count(*) AS plays FROM {DISTINCT_PLAYS}
    WHERE artist_name IS NOT NULL GROUP BY ALL)"""

PLAY_NEIGHBOURS = f"""
    SELECT user_id, position, time_utc, artist_name, track_name, prev_artist, next_artist
    FROM {with_neighbours_sql(DISTINCT_PLAYS)}"""

LISTENING_SESSIONS = f"""
    SELECT user_id, min(time_utc) AS start_utc, max(time_utc) AS last_utc, count(*) AS plays,
           sum(duration)::BIGINT AS duration,
           count(*) FILTER (pause <= 1800 AND prev_artist <> artist_name) AS artist_changes
    FROM (SELECT *, count(*) FILTER (pause > 1800)
                        OVER (PARTITION BY user_id ORDER BY position) AS session
          FROM (SELECT *, time_utc - prev_time AS pause FROM {with_neighbours_sql(PLAY_FACTS)}))
    GROUP BY user_id, session"""

TRACK_TOTALS = f"""
    SELECT user_id, track_mbid, count(*) AS my_playcount,
           sum(duration)::BIGINT AS my_listen_duration, max(time_utc) AS last_utc
    FROM {PLAY_FACTS} WHERE track_mbid IS NOT NULL GROUP BY ALL"""

LISTENER_TRACK_TOTALS = f"SELECT * EXCLUDE (last_utc) FROM ({TRACK_TOTALS})"

LISTENER_YEAR_REVIEW = f"""
    SELECT user_id, yr, count(*) AS plays, {HOURS} AS hours, count(DISTINCT artist_name) AS artists,
           count(DISTINCT artist_name) FILTER (yr = first_year) AS new_artists,
           first(artist_name ORDER BY artist_plays DESC, artist_name)
               FILTER (artist_name IS NOT NULL) AS top_artist,
           {METALNESS}
    FROM (SELECT *, min(yr) OVER (PARTITION BY user_id, artist_name) AS first_year,
                 count(*) OVER (PARTITION BY user_id, artist_name, yr) AS artist_plays
          FROM {PLAY_FACTS})
    GROUP BY user_id, yr"""

SIMILAR_ARTIST_SUGGESTIONS = f"""
    WITH heard AS {_LISTENER_ARTIST_PLAYS},
    offers AS (
        SELECT user_id, similar_artist_name AS artist_name, sum(plays)::BIGINT AS score
        FROM heard JOIN (SELECT DISTINCT artist_name, similar_artist_name FROM similar_artists
                         WHERE similar_artist_name IS NOT NULL) USING (artist_name)
        GROUP BY user_id, similar_artist_name)
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_name) AS position,
           artist_name, score
    FROM offers ANTI JOIN heard USING (user_id, artist_name) QUALIFY position <= 10"""

UNHEARD_TOP_TRACKS = f"""
    WITH favourites AS (
        SELECT * FROM {_LISTENER_ARTIST_PLAYS}
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist_name) <= 10),
    top_tracks AS (
        SELECT * FROM ({INGEST_ARTIST_TOP_TRACKS})
        QUALIFY response_id = max(response_id) OVER (PARTITION BY artist_name))
    SELECT user_id, artist_name, track_name, min(rank) AS rank, favourites.plays AS artist_plays
    FROM favourites JOIN top_tracks USING (artist_name)
    ANTI JOIN {DISTINCT_PLAYS} USING (user_id, artist_name, track_name) GROUP BY ALL"""

LISTENER_DASHBOARDS = all_panels_sql(
    "user_id", f"(SELECT *, user_id AS owner FROM {PLAY_FACTS})"
)

LISTENER_TASTE_PROFILE = f"""
    WITH heard AS (FROM {DISTINCT_PLAYS} JOIN {LATEST_ARTISTS} USING (artist_mbid)),
    tastes AS (
        SELECT user_id, count(*) AS plays, quantile_disc(listeners, 0.5) AS median_audience,
               quantile_disc(yearformed, 0.5) AS median_formed
        FROM heard GROUP BY user_id)
    SELECT t.*, placeformed AS top_place,
           (SELECT 100 * avg((median_audience > t.median_audience)::INT) FROM tastes) AS obscurity
    FROM tastes t LEFT JOIN {most_frequent_sql("heard", "user_id", "placeformed")} USING (user_id)"""
