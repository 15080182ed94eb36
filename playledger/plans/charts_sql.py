"""DuckDB reference SQL for the monthly charts."""

from playledger.plans.inputs_sql import (
    HOURS,
    IS_DEFAULT_ARTIST,
    MBID_TAGS,
    PLAY_FACTS,
    month_spine_sql,
)

PLAY_COUNT = "count(time_utc)"


def monthly_sql(source: str, condition: str, measures: str) -> str:
    """Build SQL for monthly ``measures`` of ``source`` rows matching ``condition``, gap-filled."""
    return f"""
        WITH chosen AS (SELECT * FROM {source} WHERE {condition})
        SELECT month, {measures} FROM {month_spine_sql("chosen")} LEFT JOIN chosen USING (month)
        GROUP BY month"""


def monthly_by_label_sql(source: str, columns: str) -> str:
    """Build SQL for ``columns`` of labelled ``source`` rows per month and label, gap-filled."""
    return f"""
        WITH labelled AS (SELECT * FROM {source} WHERE is_metal IS NOT NULL),
        cells AS (SELECT month, is_metal
                  FROM {month_spine_sql("labelled")}, (SELECT DISTINCT is_metal FROM labelled)),
        totals AS (
            SELECT month, is_metal, {PLAY_COUNT} AS plays, count(DISTINCT artist_mbid) AS artists,
                   sum(duration) AS duration, {HOURS} AS hours
            FROM cells LEFT JOIN labelled USING (month, is_metal) GROUP BY ALL)
        SELECT month, is_metal, {columns} FROM (
            SELECT *, 100 * artists / nullif(sum(artists) OVER w, 0) AS artist_pct,
                   100 * duration / nullif(sum(duration) OVER w, 0) AS hours_pct
            FROM totals WINDOW w AS (PARTITION BY month))"""


METALNESS = f"100 * nullif(count(*) FILTER (is_metal), 0) / {PLAY_COUNT} AS metalness"

PLAYS_MONTHLY = monthly_sql(PLAY_FACTS, "true", f"{PLAY_COUNT} AS plays")

ARTIST_PLAYS_MONTHLY = monthly_sql(
    PLAY_FACTS, IS_DEFAULT_ARTIST, f"{PLAY_COUNT} AS plays"
)

ARTIST_HOURS_MONTHLY = monthly_sql(PLAY_FACTS, IS_DEFAULT_ARTIST, f"{HOURS} AS hours")

GENRE_SHARE_MONTHLY = monthly_sql(PLAY_FACTS, "true", METALNESS)

PLAYS_BY_LABEL_MONTHLY = monthly_by_label_sql(PLAY_FACTS, "plays")

PLAYS_BY_LABEL_WIDE = monthly_sql(
    PLAY_FACTS,
    "is_metal IS NOT NULL",
    "count(*) FILTER (is_metal) AS metal_plays, count(*) FILTER (NOT is_metal) AS other_plays",
)

ARTISTS_BY_LABEL_MONTHLY = monthly_by_label_sql(PLAY_FACTS, "artists")

ARTIST_SHARE_MONTHLY = monthly_by_label_sql(PLAY_FACTS, "artist_pct AS pct")

HOURS_BY_LABEL_MONTHLY = monthly_by_label_sql(PLAY_FACTS, "hours")

DURATION_SHARE_MONTHLY = monthly_by_label_sql(
    PLAY_FACTS, "duration::BIGINT AS duration, hours_pct AS pct"
)

ARTIST_MONTHS = f"""
    WITH named AS (SELECT *, lower(artist_name) AS chart FROM {PLAY_FACTS} WHERE chart IS NOT NULL)
    SELECT chart AS artist, month, {PLAY_COUNT} AS plays, {HOURS} AS hours
    FROM {month_spine_sql("named", "chart")} LEFT JOIN named USING (chart, month) GROUP BY ALL"""

LISTENER_LABEL_CHART = f"""
    WITH facts AS (SELECT *, user_id AS chart FROM {PLAY_FACTS})
    SELECT chart AS user_id, month, count(*) FILTER (is_metal) AS metal_plays,
           count(*) FILTER (NOT is_metal) AS other_plays,
           {PLAY_COUNT} FILTER (is_metal IS NULL) AS unlabelled_plays, {METALNESS}
    FROM {month_spine_sql("facts", "chart")} LEFT JOIN facts USING (chart, month) GROUP BY ALL"""

TOP_TRACK_MONTHLY = f"""
    SELECT track_name, artist_name, month FROM {PLAY_FACTS}
    WHERE track_name IS NOT NULL AND artist_name IS NOT NULL
    GROUP BY track_name, artist_name, month
    QUALIFY row_number() OVER (PARTITION BY month
                               ORDER BY count(*) DESC, track_name, artist_name) = 1"""

TOP_TAGS_MONTHLY = f"""
    SELECT month, row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, tag) AS position,
           tag, count(*) AS plays, 100 * count(*) / total AS pct
    FROM (SELECT *, count(*) OVER (PARTITION BY month) AS total FROM {PLAY_FACTS})
    JOIN {MBID_TAGS} USING (artist_mbid)
    GROUP BY month, tag, total QUALIFY position <= 10"""

METADATA_COVERAGE_MONTHLY = f"""
    SELECT month, count(*) AS plays, count(artist_mbid) AS with_artist_mbid,
           count(track_mbid) AS with_track_mbid, count(artist_id) AS with_artist,
           count(is_metal) AS with_label,
           count(*) FILTER (artist_mbid IN (SELECT artist_mbid FROM {MBID_TAGS})) AS with_tags,
           count(*) FILTER (duration > 0) AS with_duration
    FROM {PLAY_FACTS} GROUP BY month"""
