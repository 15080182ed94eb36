"""DuckDB SQL for genre vocabularies and labels, based on pairwise tag co-occurrence."""

from playledger.plans.inputs_sql import DISTINCT_PLAYS, PLAY_FACTS
from playledger.plans.metadata_sql import INGEST_SIMILAR_TAGS

TAG_COOCCURRENCE = """
    SELECT a.tag AS tag_a, b.tag AS tag_b FROM artist_tags a JOIN artist_tags b USING (artist_mbid)
    WHERE artist_mbid <> '' AND a.tag <> b.tag
    UNION
    SELECT a.tag, b.tag FROM artist_tags a JOIN artist_tags b USING (artist_name)
    WHERE a.tag <> b.tag"""

_HAS_KEYWORD = "contains(lower(tag), 'metal')"
_KEYWORD_TAGS = f"(SELECT DISTINCT tag FROM artist_tags WHERE {_HAS_KEYWORD})"
_IS_OVERRIDDEN = "(tag IN (SELECT tag FROM tag_overrides)) IS TRUE"

BUILD_GENRE_VOCABULARY = f"""
    WITH pairs AS ({TAG_COOCCURRENCE}),
    near AS (SELECT tag, 0 AS source FROM {_KEYWORD_TAGS}
             UNION SELECT tag_b, 1 FROM pairs WHERE tag_a IN {_KEYWORD_TAGS})
    SELECT tag, source, true AS active FROM near
    UNION SELECT tag_b, 2, false FROM pairs
    WHERE tag_a IN (SELECT tag FROM near) AND tag_b NOT IN (SELECT tag FROM near)"""

CORRECT_GENRE_VOCABULARY = f"""
    SELECT tag, source, active AND NOT (source = 1 AND {_IS_OVERRIDDEN}) AS active
    FROM ({BUILD_GENRE_VOCABULARY}) WHERE NOT (source = 1 AND {_HAS_KEYWORD})"""

LABEL_ARTISTS = f"""
    WITH tagged AS (
        SELECT * FROM artist_tags
        WHERE tag IN (SELECT tag FROM ({CORRECT_GENRE_VOCABULARY}) WHERE active))
    SELECT id, artist_mbid, artist_name, is_metal AS was_metal,
           (nullif(artist_mbid, '') IN (SELECT artist_mbid FROM tagged)
            OR artist_name IN (SELECT artist_name FROM tagged)) IS TRUE AS is_metal
    FROM artists"""

SIMILAR_TAG_VOCABULARY = f"""
    WITH links AS ({INGEST_SIMILAR_TAGS})
    SELECT tag, min(source) AS source FROM (
        SELECT tag, 0 AS source FROM {_KEYWORD_TAGS}
        UNION ALL SELECT tag_b, 1 FROM links WHERE tag_a IN {_KEYWORD_TAGS}
        UNION ALL SELECT tag_a, 2 FROM links WHERE tag_b IN {_KEYWORD_TAGS})
    GROUP BY tag"""

GENRE_TAG_REVIEW = f"""
    WITH carriers AS (
        SELECT DISTINCT tag, artist_name,
               bool_or({_HAS_KEYWORD}) OVER (PARTITION BY artist_name) AS has_keyword
        FROM artist_tags WHERE artist_name IS NOT NULL),
    played AS (SELECT artist_name, count(*) AS plays FROM {DISTINCT_PLAYS} GROUP BY ALL)
    SELECT tag, count(artist_name) AS artists, count(*) FILTER (has_keyword) AS keyword_artists,
           coalesce(sum(plays) FILTER (NOT has_keyword), 0)::BIGINT AS plays_at_stake,
           {_IS_OVERRIDDEN} AS overridden
    FROM ({CORRECT_GENRE_VOCABULARY}) LEFT JOIN carriers USING (tag)
    LEFT JOIN played USING (artist_name)
    WHERE source = 1 GROUP BY tag"""

RELABELLED_PLAYS_MONTHLY = f"""
    SELECT month, count(*) AS plays, count(*) FILTER (was_metal) AS old_metal,
           count(*) FILTER (a.is_metal) AS new_metal,
           count(*) FILTER (a.is_metal AND was_metal IS NOT TRUE) AS gained,
           count(*) FILTER (was_metal AND NOT a.is_metal) AS lost
    FROM {PLAY_FACTS} p JOIN ({LABEL_ARTISTS}) a ON a.id = p.artist_id GROUP BY month"""
