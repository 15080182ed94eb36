"""DuckDB SQL for loading, repairing and inspecting the play history."""

from playledger.plans.inputs_sql import (
    DISTINCT_PLAYS,
    MONTH,
    LATEST_ARTISTS,
    STORED_PLAYS,
    documents,
    enriched,
    json_items,
    json_number,
    json_text,
)
from playledger.plans.metadata_sql import IS_PLAY, LANDED_REJECTS

_LOADED_TABLES = ("plays", "artists", "artist_tags", "similar_artists", "tracks")
_EMPTY_TABLES = {
    "similar_tags": "id tag_a tag_b created_date",
    "genre_tags": "id tag source active created_date",
    "artist_top_tracks": "id artist_mbid artist_name track_name rank playcount created_date",
}

_ORDER_BY_NEWEST = """ORDER BY time_utc DESC NULLS LAST, user_id, artist_mbid NULLS FIRST,
    artist_name NULLS FIRST, track_mbid NULLS FIRST, track_name NULLS FIRST,
    album_mbid NULLS FIRST, album_name NULLS FIRST"""

CREATE_STORE = " UNION ALL ".join(
    [f"""SELECT '{name}' AS table_name, column_name,
                   (SELECT count(*) FROM {name}) AS row_count, filled
            FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {name}) ON COLUMNS(*)
                  INTO NAME column_name VALUE filled)""" for name in _LOADED_TABLES]
    + [
        f"SELECT '{name}', unnest(string_split('{columns}', ' ')), 0, 0"
        for name, columns in _EMPTY_TABLES.items()
    ]
)

_PAGE_PLAYS = f"""
    SELECT page_id, user_id, {json_number("entry", "$.date.uts", digits="{1,10}")} AS time_utc,
           nullif({json_text("entry", "$.artist.mbid")}, '') AS artist_mbid,
           {json_text("entry", "$.artist.content")} AS artist_name,
           nullif({json_text("entry", "$.mbid")}, '') AS track_mbid,
           {json_text("entry", "$.name")} AS track_name,
           nullif({json_text("entry", "$.album.mbid")}, '') AS album_mbid,
           {json_text("entry", "$.album.content")} AS album_name
    FROM (SELECT *, unnest({json_items("doc", "$")}) AS entry FROM {documents("play_pages")})
    WHERE {IS_PLAY}"""

INIT_HISTORY = f"SELECT DISTINCT * EXCLUDE (page_id) FROM ({_PAGE_PLAYS})"

AUDIT_POLLS = f"""
    WITH opened AS (
        SELECT *, (page_no > lag(page_no) OVER w) IS NOT TRUE AS opens
        FROM (SELECT DISTINCT page_id, user_id, fetched_at, page_no FROM play_pages)
        WINDOW w AS (PARTITION BY user_id ORDER BY fetched_at, page_id)),
    polled AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY fetched_at, page_id) AS poll
        FROM opened),
    loaded AS (
        SELECT DISTINCT poll, p.* EXCLUDE (page_id)
        FROM ({_PAGE_PLAYS}) p JOIN polled USING (page_id) WHERE time_utc IS NOT NULL),
    bad AS (FROM ({LANDED_REJECTS}) r(feed, id) WHERE feed = 'play_pages' AND reason <> 'entries'),
    polls AS (
        SELECT min(page_id) FILTER (opens) AS poll_id, user_id, poll, count(*) AS pages,
               count(*) FILTER (page_id IN (SELECT id FROM bad)) AS bad_pages,
               greatest(max(page_no), 0) - count(*) FILTER (page_no > 0) AS missing_pages
        FROM polled GROUP BY user_id, poll)
    SELECT * EXCLUDE (poll),
           (SELECT count(*) FROM loaded WHERE user_id = p.user_id AND poll = p.poll) AS plays,
           CASE WHEN bad_pages > 0 OR missing_pages > 0 THEN coalesce(greatest(
               (SELECT max(time_utc) FROM plays WHERE user_id = p.user_id),
               (SELECT max(time_utc) FROM loaded WHERE user_id = p.user_id AND poll < p.poll)), 0)
           END AS refetch_from
    FROM polls p"""

HIGH_WATER_MARKS = """
    SELECT user_id, max(time_utc) AS mark, coalesce(mark, 0) AS resume_from
    FROM plays GROUP BY user_id"""

ADDED_PLAYS = f"""
    SELECT landed.* FROM ({INIT_HISTORY}) landed LEFT JOIN ({HIGH_WATER_MARKS}) USING (user_id)
    WHERE time_utc >= coalesce(mark, 0)
    EXCEPT SELECT * FROM {STORED_PLAYS}"""

UPDATE_HISTORY = f"""
    SELECT *, false AS added FROM {STORED_PLAYS} UNION ALL SELECT *, true FROM ({ADDED_PLAYS})"""

BACKFILL_HISTORY = f"""
    WITH late AS (SELECT * FROM ({INIT_HISTORY}) WHERE time_utc >= 1372469860
                  EXCEPT SELECT * FROM {STORED_PLAYS})
    SELECT user_id, {MONTH} AS month, count(*) FILTER (is_new) AS added, count(*) AS rows_after
    FROM (SELECT *, false AS is_new FROM plays UNION ALL SELECT *, true FROM late)
    GROUP BY ALL HAVING added > 0"""

DEDUPE_HISTORY = f"SELECT DISTINCT * FROM {STORED_PLAYS}"

REWIND_HISTORY = "SELECT * FROM plays WHERE (time_utc >= 1372469860) IS NOT TRUE"

BACKFILL_ARTIST_IDS = f"""
    SELECT p.* REPLACE (coalesce(p.artist_mbid, r.mbid) AS artist_mbid),
           p.artist_mbid IS NULL AND r.mbid IS NOT NULL AS filled
    FROM {STORED_PLAYS} p LEFT JOIN (
        SELECT artist_name, any_value(returned) AS mbid
        FROM (SELECT *, nullif({json_text("doc", "$.mbid")}, '') AS returned
              FROM {documents("artist_responses")})
        WHERE coalesce(artist_mbid, '') = '' AND NOT is_error
        GROUP BY artist_name HAVING count(DISTINCT returned) = 1) r USING (artist_name)"""

LATEST_PLAYS = f"""
    SELECT row_number() OVER ({_ORDER_BY_NEWEST}) AS position, * FROM plays QUALIFY position <= 100"""

# The preview query returns an arbitrary 100-row subset of this result.
PLAYS_WITH_ARTIST = f"""
    SELECT p.*, to_timestamp(time_utc) AS played_at, a.artist_name AS known_name, listeners,
           playcount, placeformed, yearformed, yearfrom, yearto, image, is_metal
    FROM {DISTINCT_PLAYS} p LEFT JOIN {LATEST_ARTISTS} a USING (artist_mbid)"""

ENRICH_PLAYS = enriched(DISTINCT_PLAYS)
