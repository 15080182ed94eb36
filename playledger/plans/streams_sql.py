"""Expected results of the streaming jobs, as DuckDB batch queries over the full tables."""

from playledger.plans.charts_sql import METALNESS
from playledger.plans.history_sql import ADDED_PLAYS, HIGH_WATER_MARKS, INIT_HISTORY
from playledger.plans.inputs_sql import (
    DISTINCT_PLAYS,
    MONTH,
    enriched,
    with_neighbours_sql,
)
from playledger.plans.listeners_sql import TRACK_TOTALS
from playledger.plans.logs_sql import INDEX_ENRICHED_LOG, enriched_lines_sql
from playledger.plans.metadata_sql import unknown_artists_sql

STREAM_PLAYS = ADDED_PLAYS

STREAM_ENRICHED_LOG = enriched_lines_sql(
    f"""(FROM ({ADDED_PLAYS}) LEFT JOIN ({HIGH_WATER_MARKS}) USING (user_id)
         WHERE time_utc > coalesce(mark, 0))"""
)

STREAM_DEDUPE = f"SELECT * FROM {DISTINCT_PLAYS}"

STREAM_ENRICH = enriched("(SELECT * FROM plays WHERE time_utc IS NOT NULL)")

STREAM_UNRESEARCHED_ARTISTS = unknown_artists_sql(f"({INIT_HISTORY})")

STREAM_MONTHLY = (
    f"SELECT {MONTH} AS month, count(*) AS plays FROM {DISTINCT_PLAYS} GROUP BY ALL"
)

STREAM_TRACK_TOTALS = TRACK_TOTALS

STREAM_LOG_GENRE_SHARE = f"""
    SELECT {MONTH} AS month, count(*) AS plays, {METALNESS}
    FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM ({INDEX_ENRICHED_LOG})) GROUP BY ALL"""

STREAM_TRANSITIONS = f"""
    SELECT user_id, time_utc, prev_artist AS from_artist, artist_name AS to_artist
    FROM {with_neighbours_sql(DISTINCT_PLAYS)} WHERE prev_artist <> artist_name"""
