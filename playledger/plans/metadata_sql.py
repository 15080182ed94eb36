"""DuckDB SQL for ingesting raw API responses, finding missing metadata and refreshing it."""

from playledger.plans.inputs_sql import (
    DISTINCT_PLAYS,
    LATEST_TRACKS,
    documents,
    json_items,
    json_number,
    json_text,
    most_frequent_sql,
)


def _latest_per_request_sql(feed: str, predicate: str) -> str:
    return f"""(
        SELECT response_id, nullif(artist_mbid, '') AS artist_mbid, artist_name, doc
        FROM {documents(feed)} WHERE {predicate} AND NOT is_error
        QUALIFY response_id = max(response_id) OVER (PARTITION BY nullif(artist_mbid, ''),
                                                                  artist_name))"""


_LATEST_ARTIST_RESPONSES = _latest_per_request_sql(
    "artist_responses", "kind = 'OBJECT'"
)


def _explode_names_sql(json_path: str, alias: str) -> str:
    return f"""
        SELECT DISTINCT response_id, artist_mbid, artist_name,
                        {json_text("entry", "$.name")} AS {alias}
        FROM (SELECT *, unnest({json_items("doc", json_path)}) AS entry FROM {_LATEST_ARTIST_RESPONSES})
        WHERE {alias} IS NOT NULL"""


def _rejects_sql(
    feed: str, id_column: str, allowed_types: str, bad_count_expr: str = "NULL::BIGINT"
) -> str:
    return f"""
        SELECT DISTINCT '{feed}' AS feed, {id_column} AS document_id,
               CASE WHEN regexp_full_match(coalesce(body, ''), ' *') THEN 'empty'
                    WHEN kind IS NULL THEN 'invalid'
                    WHEN is_error THEN 'error'
                    WHEN kind NOT IN ({allowed_types}) THEN 'shape'
                    WHEN bad > 0 AND kind <> 'NULL' THEN 'entries' END AS reason,
               CASE WHEN reason = 'entries' THEN bad END AS bad_entries
        FROM (SELECT *, {bad_count_expr} AS bad FROM {documents(feed)}) WHERE reason IS NOT NULL"""


def unknown_artists_sql(relation: str) -> str:
    """Build a query for artists in ``relation`` that match no stored artist by mbid or name."""
    return f"""
        SELECT * FROM (SELECT DISTINCT nullif(artist_mbid, '') AS artist_mbid, artist_name
                       FROM {relation}) p
        WHERE NOT EXISTS (SELECT * FROM artists a
                          WHERE a.artist_mbid = p.artist_mbid OR a.artist_name = p.artist_name)"""


IS_PLAY = (
    "json_type(entry, '$.artist') = 'OBJECT' AND json_type(entry, '$.album') = 'OBJECT'"
)

INGEST_ARTISTS = f"""
    SELECT response_id, r.artist_mbid AS requested_mbid, r.artist_name AS requested_name,
           nullif({json_text("doc", "$.mbid")}, '') AS artist_mbid,
           {json_text("doc", "$.name")} AS artist_name,
           {json_number("doc", "$.stats.listeners")} AS listeners,
           {json_number("doc", "$.stats.playcount")} AS playcount,
           {json_text("doc", "$.bio.placeformed")} AS placeformed,
           {json_number("doc", "$.bio.yearformed", "INT")} AS yearformed,
           {json_number("doc", "$.bio.formationlist.yearfrom", "INT")} AS yearfrom,
           {json_number("doc", "$.bio.formationlist.yearto", "INT")} AS yearto,
           {json_text("large[1]", "$.content")} AS image
    FROM (SELECT *, list_filter({json_items("doc", "$.image")},
                                lambda entry: (entry ->> '$.size') = 'large') AS large
          FROM {_LATEST_ARTIST_RESPONSES}) r"""

INGEST_ARTIST_TAGS = _explode_names_sql("$.tags.tag", "tag")

INGEST_SIMILAR_ARTISTS = _explode_names_sql("$.similar.artist", "similar_artist_name")

INGEST_SIMILAR_TAGS = f"""
    SELECT DISTINCT tag AS tag_a, {json_text("entry", "$")} AS tag_b
    FROM (SELECT tag, unnest({json_items("doc", "$")}) AS entry FROM (
        SELECT * FROM {documents("tag_responses")}
        WHERE tag IS NOT NULL AND kind IN ('ARRAY', 'VARCHAR')
        QUALIFY response_id = max(response_id) OVER (PARTITION BY tag)))
    WHERE tag_b IS NOT NULL"""

INGEST_ARTIST_TOP_TRACKS = f"""
    SELECT response_id, place::INT AS place, artist_mbid, artist_name,
           {json_text("entry", "$.name")} AS track_name,
           {json_number("entry", "$.rank", "INT")} AS rank,
           {json_number("entry", "$.playcount")} AS playcount
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM (
        SELECT *, {json_items("doc", "$")} AS entries
        FROM {_latest_per_request_sql("top_track_responses", "kind IN ('ARRAY', 'OBJECT')")}))
    WHERE track_name IS NOT NULL"""

LANDED_REJECTS = " UNION ALL ".join(
    [
        _rejects_sql(
            "play_pages",
            "page_id",
            "'ARRAY', 'OBJECT', 'NULL'",
            f"len(list_filter({json_items('doc', '$')}, lambda entry: ({IS_PLAY}) IS NOT TRUE))",
        ),
        _rejects_sql("artist_responses", "response_id", "'OBJECT'"),
        _rejects_sql("track_responses", "response_id", "'OBJECT'"),
        _rejects_sql("tag_responses", "response_id", "'ARRAY', 'VARCHAR'"),
        _rejects_sql("top_track_responses", "response_id", "'ARRAY', 'OBJECT'"),
    ]
)

UNRESEARCHED_ARTISTS = unknown_artists_sql("plays")

UNRESEARCHED_TRACKS = """
    SELECT DISTINCT track_mbid, artist_name, track_name
    FROM plays ANTI JOIN tracks USING (track_mbid) WHERE track_mbid <> ''"""

ARTIST_RESEARCH = f"""(
    SELECT w.artist_mbid AS requested_mbid, w.artist_name AS requested_name, r.response_id,
           r.artist_mbid, r.artist_name,
           CASE WHEN r.artist_mbid IS NULL AND r.artist_name IS NULL THEN 'unanswered'
                WHEN r.artist_mbid IN (SELECT artist_mbid FROM artists) THEN 'known'
                WHEN r.artist_mbid IS NULL
                     AND r.artist_name IN (SELECT artist_name FROM artists) THEN 'known'
                WHEN response_id = max(response_id) OVER (PARTITION BY r.artist_mbid, r.artist_name)
                     THEN 'added'
                ELSE 'repeat' END AS status
    FROM ({UNRESEARCHED_ARTISTS}) w
    LEFT JOIN ({INGEST_ARTISTS}) r ON w.artist_mbid IS NOT DISTINCT FROM r.requested_mbid
                                  AND w.artist_name IS NOT DISTINCT FROM r.requested_name)"""

REFRESH_ARTISTS = f"""
    SELECT * EXCLUDE (response_id),
           (SELECT count(*) FROM ({INGEST_ARTIST_TAGS}) t
            WHERE t.response_id = r.response_id AND r.status = 'added') AS tags_added,
           (SELECT count(*) FROM ({INGEST_SIMILAR_ARTISTS}) s
            WHERE s.response_id = r.response_id AND r.status = 'added') AS similar_added
    FROM {ARTIST_RESEARCH} r"""

REFRESH_TRACKS = f"""
    SELECT track_mbid, track_name, artist_name,
           {json_number("doc", "$.duration", digits="{1,18}")} AS duration,
           {json_number("doc", "$.listeners", digits="{1,18}")} AS listeners,
           {json_number("doc", "$.playcount", digits="{1,18}")} AS playcount
    FROM {documents("track_responses")} SEMI JOIN ({UNRESEARCHED_TRACKS}) USING (track_mbid)
    WHERE kind = 'OBJECT' AND NOT is_error
    QUALIFY response_id = max(response_id) OVER (PARTITION BY track_mbid)"""

ARTIST_SPELLINGS = f"""
    SELECT artist_mbid, count(*) AS spellings,
           string_agg(artist_name, ' | ' ORDER BY artist_name) AS names,
           first(artist_name ORDER BY plays DESC, artist_name) AS usual_name
    FROM (SELECT artist_mbid, artist_name, count(*) AS plays FROM {DISTINCT_PLAYS} GROUP BY ALL)
    WHERE artist_mbid IS NOT NULL AND artist_name IS NOT NULL GROUP BY artist_mbid"""

BUILD_ALBUMS = f"""
    WITH played AS (FROM {DISTINCT_PLAYS} WHERE album_mbid IS NOT NULL)
    SELECT album_mbid, album_name, artist_name, tracks, duration, listeners, playcount
    FROM (SELECT album_mbid, count(DISTINCT track_mbid) AS tracks,
                 count(DISTINCT user_id) AS listeners, count(*) AS playcount
          FROM played GROUP BY ALL)
    LEFT JOIN (SELECT album_mbid, sum(duration)::BIGINT AS duration
               FROM (SELECT DISTINCT album_mbid, track_mbid FROM played)
               JOIN {LATEST_TRACKS} USING (track_mbid) GROUP BY ALL) USING (album_mbid)
    LEFT JOIN {most_frequent_sql("played", "album_mbid", "album_name")} USING (album_mbid)
    LEFT JOIN {most_frequent_sql("played", "album_mbid", "artist_name")} USING (album_mbid)"""
