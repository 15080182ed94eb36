"""Subqueries shared by the DuckDB SQL statements.

The statements favour readability over scalability and share no code with the Spark jobs.
They expect each table to be registered as a view of the same name, and use the default parameters.
"""

STORED_PLAYS = """(
    SELECT * REPLACE (nullif(artist_mbid, '') AS artist_mbid, nullif(track_mbid, '') AS track_mbid,
                      nullif(album_mbid, '') AS album_mbid)
    FROM plays)"""

DISTINCT_PLAYS = f"(SELECT DISTINCT * FROM {STORED_PLAYS} WHERE time_utc IS NOT NULL)"

LATEST_ARTISTS = """(
    SELECT * FROM artists WHERE artist_mbid <> ''
    QUALIFY id = max(id) OVER (PARTITION BY artist_mbid))"""

LATEST_TRACKS = """(
    SELECT * FROM tracks WHERE track_mbid <> ''
    QUALIFY id = max(id) OVER (PARTITION BY track_mbid))"""

MBID_TAGS = """(
    SELECT DISTINCT artist_mbid, tag FROM artist_tags
    WHERE artist_mbid <> '' AND tag IS NOT NULL)"""

PLAYED_AT = "make_timestamp(time_utc * 1000000)"
MONTH = f"strftime({PLAYED_AT}, '%Y-%m')"
YEAR = f"year({PLAYED_AT})::INT"
HOURS = "sum(duration)::DOUBLE / 3600000"

# Distinct timestamped plays with their month, year, genre label and duration.
PLAY_FACTS = f"""(
    SELECT p.*, {MONTH} AS month, {YEAR} AS yr, a.id AS artist_id, a.is_metal, t.duration
    FROM {DISTINCT_PLAYS} p
    LEFT JOIN {LATEST_ARTISTS} a ON a.artist_mbid = p.artist_mbid
    LEFT JOIN {LATEST_TRACKS} t ON t.track_mbid = p.track_mbid)"""

IS_DEFAULT_ARTIST = "lower(artist_name) = 'quorvane'"

PLAY_ORDER = "time_utc, artist_name NULLS FIRST, track_name NULLS FIRST"


def month_spine_sql(relation: str, group_key: str = "1") -> str:
    """Build a ``(chart, month)`` spine over the months of ``relation``, per ``group_key``."""
    bounds = "(min(month) || '-01')::DATE, (max(month) || '-01')::DATE"
    return f"""(
        SELECT chart, strftime(unnest(months), '%Y-%m') AS month
        FROM (SELECT {group_key} AS chart, generate_series({bounds}, INTERVAL 1 MONTH) AS months
              FROM {relation} GROUP BY chart))"""


def with_neighbours_sql(relation: str) -> str:
    """Add each play's position, previous timestamp, and previous and next artist."""
    return f"""(
        SELECT *, row_number() OVER w AS position, lag(time_utc) OVER w AS prev_time,
               lag(artist_name) OVER w AS prev_artist, lead(artist_name) OVER w AS next_artist
        FROM {relation} WINDOW w AS (PARTITION BY user_id ORDER BY {PLAY_ORDER}))"""


def most_frequent_sql(relation: str, key: str, column: str) -> str:
    """Select the most frequent non-empty ``column`` value per ``key``; ties use sort order."""
    return f"""(
        SELECT {key}, {column} FROM {relation} WHERE {column} <> '' GROUP BY {key}, {column}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {column}) = 1)"""


def enriched(relation: str) -> str:
    """Enrich the plays in ``relation`` with tags, track details and the genre flag."""
    return f"""
        SELECT p.user_id, p.time_utc, p.artist_name, p.album_name, g.tags, t.duration, t.listeners,
               coalesce(t.track_name, p.track_name) AS track_name, a.is_metal
        FROM {relation} p
        LEFT JOIN {LATEST_TRACKS} t ON t.track_mbid = p.track_mbid
        LEFT JOIN {LATEST_ARTISTS} a ON a.artist_mbid = p.artist_mbid
        LEFT JOIN (SELECT artist_mbid, string_agg(tag, ',' ORDER BY tag) AS tags
                   FROM {MBID_TAGS} GROUP BY ALL) g ON g.artist_mbid = p.artist_mbid"""


def documents(feed: str) -> str:
    """Parse a landed ``feed``, adding the JSON ``doc``, its type (``kind``) and ``is_error``."""
    return f"""(
        SELECT *, json_type(doc) AS kind, json_exists(doc, '$.error') AS is_error
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM {feed}))"""


def json_text(doc: str, path: str) -> str:
    """Extract the value at ``path`` if it is a JSON string, otherwise NULL."""
    return (
        f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN {doc} ->> '{path}' END"
    )


def json_number(
    doc: str, path: str, sql_type: str = "BIGINT", digits: str = "+"
) -> str:
    """Cast the JSON digit string at ``path`` to ``sql_type``; NULL if invalid or out of range."""
    return f"TRY_CAST(regexp_extract({json_text(doc, path)}, '^[0-9]{digits}$') AS {sql_type})"


def json_items(doc: str, path: str) -> str:
    """Extract the array at ``path``, wrapping a non-array value in a single-element list."""
    return f"""CASE WHEN json_type({doc}, '{path}') = 'ARRAY' THEN json_extract({doc}, '{path}[*]')
                    ELSE [json_extract({doc}, '{path}')] END"""
