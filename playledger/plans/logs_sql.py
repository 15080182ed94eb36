"""DuckDB SQL for exports, log indexing and dashboards."""

from playledger.plans.charts_sql import PLAY_COUNT, monthly_by_label_sql, monthly_sql
from playledger.plans.history_sql import (
    ADDED_PLAYS,
    BACKFILL_ARTIST_IDS,
    HIGH_WATER_MARKS,
)
from playledger.plans.inputs_sql import (
    DISTINCT_PLAYS,
    HOURS,
    IS_DEFAULT_ARTIST,
    MONTH,
    LATEST_ARTISTS,
    PLAY_FACTS,
    PLAYED_AT,
    YEAR,
    enriched,
)
from playledger.plans.metadata_sql import (
    ARTIST_RESEARCH,
    INGEST_ARTIST_TAGS,
    REFRESH_TRACKS,
)
from playledger.plans.panels_sql import all_panels_sql
from playledger.plans.rankings_sql import ranked_neighbours_sql, ranked_tracks_sql

_QUOTED_TEXT_PATTERN = r'"((?:[^"\\\n\r]|\\[\\"nr])*)"'
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_PLAY_LINE_PATTERN = (
    rf"^{_TIMESTAMP_PATTERN} time_utc=(\d{{1,10}}) artist_mbid=([^ ]*) artist_name={_QUOTED_TEXT_PATTERN} track_mbid=([^ ]*)"
    rf" track_name={_QUOTED_TEXT_PATTERN} album_mbid=([^ ]*) album_name={_QUOTED_TEXT_PATTERN} duration=(\d{{0,18}})$"
)
_ENRICHED_LINE_PATTERN = (
    rf"^(\d{{1,10}}) artist_name={_QUOTED_TEXT_PATTERN} album_name={_QUOTED_TEXT_PATTERN} tags={_QUOTED_TEXT_PATTERN} duration=(\d{{0,18}})"
    rf" listeners=(\d{{0,18}}) track_name={_QUOTED_TEXT_PATTERN} is_metal=([^ ]*)$"
)


def _escape_sql(columns: str) -> str:
    return ", ".join(
        rf"""replace(replace(regexp_replace(coalesce({name}::VARCHAR, ''), '[\\"]', '\\\0', 'g'),
                             chr(10), '\n'), chr(13), '\r')"""
        for name in columns.split()
    )


def _unescape_sql(field: str) -> str:
    unescape_expr = (
        r"""replace(replace(replace(piece, '\n', chr(10)), '\r', chr(13)), '\"', '"')"""
    )
    segments_expr = (
        rf"list_transform(string_split(f.{field}, '\\'), lambda piece: {unescape_expr})"
    )
    return rf"nullif(array_to_string({segments_expr}, '\'), '') AS {field}"


def _is_too_old_sql(time_column: str) -> str:
    return f"epoch_us(received_at) - {time_column} * 1000000 > 9999 * 86400000000"


def _matching_lines_sql(pattern: str, fields: str) -> str:
    return f"""(
        SELECT *, regexp_extract(line, '{pattern}', {fields.split()}) AS f,
               TRY_CAST(f['time_utc'] AS BIGINT) AS time_utc
        FROM log_lines WHERE source_type = 'listens') WHERE NOT {_is_too_old_sql("time_utc")}"""


def enriched_lines_sql(relation: str) -> str:
    return f"""
        SELECT user_id,
               printf('%d artist_name="%s" album_name="%s" tags="%s" duration=%s listeners=%s'
                      || ' track_name="%s" is_metal=%s', time_utc,
                      {_escape_sql("artist_name album_name tags duration listeners")},
                      {_escape_sql("track_name is_metal")}) AS line
        FROM ({enriched(relation)}) WHERE artist_name IS NOT NULL AND track_name IS NOT NULL"""


def _nullify_blanks_sql(table: str, columns: str) -> str:
    replacements = ", ".join(
        f"nullif({name}, '') AS {name}" for name in columns.split()
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


EXPORT_PLAY_LOG = f"""
    SELECT user_id,
           printf('%s time_utc=%d artist_mbid=%s artist_name="%s" track_mbid=%s track_name="%s"'
                  || ' album_mbid=%s album_name="%s" duration=%s',
                  strftime({PLAYED_AT}, '%Y-%m-%d %H:%M:%S'), time_utc,
                  {_escape_sql("artist_mbid artist_name track_mbid track_name")},
                  {_escape_sql("album_mbid album_name duration")}) AS line
    FROM {PLAY_FACTS}"""

EXPORT_ENRICHED_LOG = enriched_lines_sql(
    f"(SELECT * FROM {DISTINCT_PLAYS} WHERE time_utc > 1372469860)"
)

# Each nested WITH shadows the base tables with their state after the preceding stages.
SYNC_AND_EXPORT = f"""
    WITH marks AS ({HIGH_WATER_MARKS}), loaded AS (FROM plays UNION ALL ({ADDED_PLAYS}))
    FROM (
        WITH plays AS (FROM loaded),
        found AS (FROM {ARTIST_RESEARCH} WHERE status = 'added'),
        all_artists AS (
            FROM artists UNION ALL BY NAME
            SELECT (SELECT coalesce(max(id), 0) FROM artists)
                   + row_number() OVER (ORDER BY response_id) AS id, artist_mbid, false AS is_metal
            FROM found),
        all_tags AS (FROM artist_tags UNION ALL BY NAME
                     FROM ({INGEST_ARTIST_TAGS}) SEMI JOIN found USING (response_id)),
        all_tracks AS (FROM tracks UNION ALL BY NAME SELECT 0 AS id, * FROM ({REFRESH_TRACKS})),
        increment AS (
            SELECT DISTINCT p.* EXCLUDE (filled)
            FROM ({BACKFILL_ARTIST_IDS}) p LEFT JOIN marks USING (user_id)
            WHERE time_utc > coalesce(mark, 0))
        FROM (
            WITH artists AS (FROM all_artists), artist_tags AS (FROM all_tags),
                 tracks AS (FROM all_tracks)
            {enriched_lines_sql("increment")}))"""

EXPORT_ARTIST_LOOKUP = _nullify_blanks_sql(
    "artists", "artist_mbid artist_name placeformed image"
)

EXPORT_TRACK_LOOKUP = _nullify_blanks_sql("tracks", "track_mbid track_name artist_name")

_PLAY_FIELDS = "time_utc artist_mbid artist_name track_mbid track_name album_mbid album_name duration"

INDEX_PLAY_LOG = f"""
    SELECT line_id, user_id, time_utc,
           nullif(f.artist_mbid, '') AS artist_mbid, {_unescape_sql("artist_name")},
           nullif(f.track_mbid, '') AS track_mbid, {_unescape_sql("track_name")},
           nullif(f.album_mbid, '') AS album_mbid, {_unescape_sql("album_name")},
           TRY_CAST(f.duration AS BIGINT) AS duration
    FROM {_matching_lines_sql(_PLAY_LINE_PATTERN, _PLAY_FIELDS)}"""

_ENRICHED_FIELDS = (
    "time_utc artist_name album_name tags duration listeners track_name is_metal"
)

INDEX_ENRICHED_LOG = f"""
    SELECT line_id, user_id, time_utc, {_unescape_sql("artist_name")}, {_unescape_sql("album_name")},
           {_unescape_sql("tags")}, TRY_CAST(f.duration AS BIGINT) AS duration,
           TRY_CAST(f.listeners AS BIGINT) AS listeners, {_unescape_sql("track_name")},
           CASE WHEN lower(f.is_metal) IN ('true', '1') THEN true
                WHEN lower(f.is_metal) IN ('false', '0') THEN false END AS is_metal
    FROM {_matching_lines_sql(_ENRICHED_LINE_PATTERN, _ENRICHED_FIELDS)}"""

_LINES_WITH_EVENT_TIME = rf"""(
    SELECT *,
           coalesce(epoch(try_strptime(regexp_extract(line, '^({_TIMESTAMP_PATTERN}) ', 1),
                                       '%Y-%m-%d %H:%M:%S'))::BIGINT,
                    TRY_CAST(regexp_extract(line, '^(\d{{1,10}}) ', 1) AS BIGINT)) AS event_time,
           CASE WHEN event_time IS NULL THEN 'undated'
                WHEN {_is_too_old_sql("event_time")} THEN 'too_old' ELSE 'accepted' END AS verdict
    FROM log_lines)"""

ACCEPT_BACKFILL = f"""
    SELECT line_id, index_name, source_type, event_time, verdict FROM {_LINES_WITH_EVENT_TIME}"""

SEARCH_LOG = f"""
    SELECT line_id, user_id, event_time, line FROM {_LINES_WITH_EVENT_TIME}
    WHERE verdict = 'accepted' AND source_type = 'listens' AND index_name = 'music'
      AND year(make_timestamp(event_time * 1000000)) = 2014"""

_EVENTS = f"""(
    SELECT DISTINCT * EXCLUDE (line_id), {MONTH} AS month, {YEAR} AS yr FROM ({INDEX_PLAY_LOG}))"""

GENRE_DASHBOARD_FROM_LOG = monthly_by_label_sql(
    f"(SELECT e.*, is_metal FROM {_EVENTS} e JOIN {LATEST_ARTISTS} USING (artist_mbid))",
    "artists, artist_pct, hours, hours_pct",
)

ARTIST_DASHBOARD_FROM_LOG = f"""
    WITH heard AS {_EVENTS}
    SELECT 'artist_plays_monthly' AS panel, month AS item, plays::DOUBLE AS amount,
           NULL::VARCHAR AS length, NULL::BIGINT AS position
    FROM ({monthly_sql("heard", IS_DEFAULT_ARTIST, f"{PLAY_COUNT} AS plays")})
    UNION ALL SELECT 'artist_hours_monthly', month, hours, NULL, NULL
    FROM ({monthly_sql("heard", IS_DEFAULT_ARTIST, f"{HOURS} AS hours")})
    UNION ALL SELECT 'top_tracks_by_plays', track_name, listens, length, position
    FROM ({ranked_tracks_sql("heard", "count(*)", "count(*) AS listens")})
    UNION ALL SELECT 'top_tracks_by_hours', track_name, hours, length, position
    FROM ({ranked_tracks_sql("heard", "sum(duration)", f"{HOURS} AS hours")})
    UNION ALL SELECT 'previous_artists', prev_artist, plays, NULL, position
    FROM ({ranked_neighbours_sql("heard", "prev_artist")})
    UNION ALL SELECT 'next_artists', next_artist, plays, NULL, position
    FROM ({ranked_neighbours_sql("heard", "next_artist")})"""

YEAR_DASHBOARD_FROM_LOG = f"""
    SELECT yr, artist_name, count(*) AS plays, {HOURS} AS hours,
           row_number() OVER (w ORDER BY count(*) DESC, artist_name) AS plays_position,
           row_number() OVER (w ORDER BY sum(duration) DESC NULLS LAST, artist_name)
               AS hours_position
    FROM {_EVENTS} WHERE artist_name IS NOT NULL GROUP BY yr, artist_name
    WINDOW w AS (PARTITION BY yr)"""


def _indexed_events_sql(events_sql: str) -> str:
    return f"""(
        SELECT DISTINCT index_name AS owner, {MONTH} AS month, e.* EXCLUDE (line_id)
        FROM ({events_sql}) e JOIN log_lines USING (line_id) WHERE index_name IS NOT NULL)"""


DASHBOARDS_FROM_INDEX = all_panels_sql(
    "index_name",
    f"""(SELECT e.*, is_metal
         FROM {_indexed_events_sql(INDEX_PLAY_LOG)} e LEFT JOIN {LATEST_ARTISTS} USING (artist_mbid))""",
    _indexed_events_sql(INDEX_ENRICHED_LOG),
)
