"""Parse raw API responses into typed rows.

:func:`parse_feed` parses and validates each body once. :func:`get_quarantine_rows` returns the
invalid documents, and the other functions extract rows from the valid ones. Malformed documents
never cause any of them to fail.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from playledger.functions.documents import items, mbid, number, shaped, text
from playledger.functions.text import blank_to_null
from playledger.operators.ranking import get_first_per_group
from playledger.session import cached
from playledger.sources.parsing import ensure_parallelism, with_columns_evaluated_once
from playledger.sources.quarantine import quarantine_rejects

PAGES_FEED = "play_pages"
ARTISTS_FEED = "artist_responses"
TRACKS_FEED = "track_responses"
TAGS_FEED = "tag_responses"
TOP_TRACKS_FEED = "top_track_responses"

# The first character of a JSON value identifies its type.
_LIST = "["
_OBJECT = "{"
_STRING = '"'
_NULL = "n"

# Response schemas. Leaf fields stay VARIANT until their JSON type has been checked. So do nested
# arrays, because a single-element array may arrive as just the element.
_NAMED_ID_SCHEMA = "STRUCT<mbid: VARIANT, content: VARIANT>"
_ENTRY_SCHEMA = f"""STRUCT<
    date: STRUCT<uts: VARIANT>, artist: {_NAMED_ID_SCHEMA}, mbid: VARIANT, name: VARIANT,
    album: {_NAMED_ID_SCHEMA}>"""
_ARTIST_SCHEMA = """STRUCT<
    mbid: VARIANT, name: VARIANT, stats: STRUCT<listeners: VARIANT, playcount: VARIANT>,
    bio: STRUCT<placeformed: VARIANT, yearformed: VARIANT,
                formationlist: STRUCT<yearfrom: VARIANT, yearto: VARIANT>>,
    image: VARIANT, tags: STRUCT<tag: VARIANT>, similar: STRUCT<artist: VARIANT>>"""
_IMAGE_SCHEMA = "STRUCT<size: STRING, content: VARIANT>"
_NAME_SCHEMA = "STRUCT<name: VARIANT>"
_TRACK_SCHEMA = "STRUCT<duration: VARIANT, listeners: VARIANT, playcount: VARIANT>"
_TOP_TRACK_SCHEMA = "STRUCT<name: VARIANT, rank: VARIANT, playcount: VARIANT>"

_IS_PLAY = "entry.artist IS NOT NULL AND entry.album IS NOT NULL"


class FeedSpec(NamedTuple):
    """A feed's accepted JSON types (``kinds``) and its body or element schema (``shape``)."""

    kinds: tuple[str, ...]
    shape: str


FEEDS = {
    PAGES_FEED: FeedSpec((_LIST, _OBJECT, _NULL), _ENTRY_SCHEMA),
    ARTISTS_FEED: FeedSpec((_OBJECT,), _ARTIST_SCHEMA),
    TRACKS_FEED: FeedSpec((_OBJECT,), _TRACK_SCHEMA),
    TAGS_FEED: FeedSpec((_LIST, _STRING), "VARIANT"),
    TOP_TRACKS_FEED: FeedSpec((_LIST, _OBJECT), _TOP_TRACK_SCHEMA),
}


def parse_feed(landed: DataFrame, feed: str) -> DataFrame:
    """Parse each body into ``document``, adding ``reason`` and ``bad_entries`` for rejected ones.

    ``reason`` is the first that applies: ``empty``, ``invalid`` (not exactly one complete JSON
    value), ``error`` (an API error response), ``shape`` (a JSON type the feed does not accept) or
    ``entries`` (a page with entries that are not plays). Only rejected rows keep their ``body``.

    If an object has duplicate keys, the last value is used. Spark's parser requires a session
    config for this, which this function enables as a side effect.
    """
    landed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    json_types, schema = FEEDS[feed]
    extract = items if _LIST in json_types else shaped
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the body in
    # an array followed by its own hash, then check that the hash is parsed as the second element.
    wrapped_expr = "try_parse_json('[' || body || ',' || hash(body) || ']')"
    wrapped_df = with_columns_evaluated_once(
        ensure_parallelism(landed), framed=wrapped_expr
    )
    is_valid_json = f"({shaped('framed', 'INT', '$[1]')} = hash(body)) IS TRUE"
    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(wrapped_df, is_whole=is_valid_json),
        kind=r"left(trim(LEADING ' \t\r\n' FROM body), 1)",
        is_error=f"{shaped('framed', 'VARIANT', '$[0].error')} IS NOT NULL",
        document=f"IF(is_whole, {extract('framed', schema, '$[0]')}, NULL)",
    )

    bad_entry_count = (
        f"size(filter(document, entry -> NOT ({_IS_PLAY})))"
        if feed == PAGES_FEED
        else "0"
    )
    reason = f"""CASE WHEN body IS NULL OR trim(body) = '' THEN 'empty'
                      WHEN NOT is_whole THEN 'invalid'
                      WHEN is_error THEN 'error'
                      WHEN NOT contains('{"".join(json_types)}', kind) THEN 'shape'
                      WHEN kind <> '{_NULL}' AND {bad_entry_count} > 0 THEN 'entries' END"""
    return parsed_df.selectExpr("*", f"{reason} AS reason").selectExpr(
        *(name for name in landed.columns if name != "body"),
        "document",
        "reason",
        f"IF(reason = 'entries', CAST({bad_entry_count} AS BIGINT), NULL) AS bad_entries",
        "IF(reason IS NULL, NULL, body) AS body",
    )


def get_quarantine_rows(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Return the rejected documents of a parsed feed as quarantine rows."""
    id_column = "page_id" if feed == PAGES_FEED else "response_id"
    return parsed_df.filter("reason IS NOT NULL").selectExpr(
        f"{id_column} AS document_id", "reason", "bad_entries", "body"
    )


@contextmanager
def screened(landed: DataFrame, feed: str, location: str) -> Iterator[DataFrame]:
    """Yield the parsed, cached feed after quarantining its rejected rows under ``location``."""
    with cached(parse_feed(landed, feed)) as parsed_df:
        quarantine_rejects(location, feed, get_quarantine_rows(parsed_df, feed))
        yield parsed_df


def extract_plays(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Return one row per page entry that has an artist and an album, including duplicates.

    A now-playing entry has no date, so its ``time_utc`` is null. ``page_columns`` are passed
    through as the leading columns.
    """
    return (
        pages.selectExpr(*page_columns, "user_id", "explode(document) AS entry")
        .filter(_IS_PLAY)
        .selectExpr(
            *page_columns,
            "user_id",
            f"{number('entry.date.uts', max_digits=10)} AS time_utc",
            f"{mbid('entry.artist.mbid')} AS artist_mbid",
            f"{text('entry.artist.content')} AS artist_name",
            f"{mbid('entry.mbid')} AS track_mbid",
            f"{text('entry.name')} AS track_name",
            f"{mbid('entry.album.mbid')} AS album_mbid",
            f"{text('entry.album.content')} AS album_name",
        )
    )


def get_latest_artist_responses(responses: DataFrame) -> DataFrame:
    """Return the latest valid response per artist request, with ``tags`` and ``similar`` names."""
    large_images = (
        f"filter({items('answer.image', _IMAGE_SCHEMA)}, image -> image.size = 'large')"
    )
    latest_df = _get_latest_per_artist_request(responses)
    return latest_df.withColumnRenamed("document", "answer").selectExpr(
        "response_id",
        "artist_mbid AS requested_mbid",
        "artist_name AS requested_name",
        f"{mbid('answer.mbid')} AS artist_mbid",
        f"{text('answer.name')} AS artist_name",
        f"{number('answer.stats.listeners')} AS listeners",
        f"{number('answer.stats.playcount')} AS playcount",
        f"{text('answer.bio.placeformed')} AS placeformed",
        f"{number('answer.bio.yearformed', 'INT')} AS yearformed",
        f"{number('answer.bio.formationlist.yearfrom', 'INT')} AS yearfrom",
        f"{number('answer.bio.formationlist.yearto', 'INT')} AS yearto",
        f"{text(f'get({large_images}, 0).content')} AS image",
        f"{_distinct_texts_expr(items('answer.tags.tag', _NAME_SCHEMA) + '.name')} AS tags",
        f"{_distinct_texts_expr(items('answer.similar.artist', _NAME_SCHEMA) + '.name')} AS similar",
    )


def extract_artist_tags(artist_responses: DataFrame) -> DataFrame:
    """Return one row per artist response and tag, keyed by the requested MBID and name."""
    return _select_with_request_keys(artist_responses, "explode(tags) AS tag")


def extract_similar_artists(artist_responses: DataFrame) -> DataFrame:
    """Return a directed link from each response's requested MBID and name to each similar artist."""
    return _select_with_request_keys(
        artist_responses, "explode(similar) AS similar_artist_name"
    )


def resolve_artist_ids(responses: DataFrame) -> DataFrame:
    """Return ``(artist_name, resolved_mbid)`` where name-only requests yield exactly one MBID."""
    return (
        responses.filter("reason IS NULL AND nullif(artist_mbid, '') IS NULL")
        .selectExpr("artist_name", f"{mbid('document.mbid')} AS returned")
        .dropna()
        .groupBy("artist_name")
        .agg(F.min("returned").alias("resolved_mbid"), F.max("returned").alias("other"))
        .filter("resolved_mbid = other")
        .drop("other")
    )


def get_latest_track_responses(responses: DataFrame) -> DataFrame:
    """Return the latest valid response per track MBID, with the requested track and artist names."""
    latest_df = _get_latest_valid(responses.filter("track_mbid <> ''"), "track_mbid")
    return latest_df.withColumnRenamed("document", "answer").selectExpr(
        "response_id",
        "track_mbid",
        "track_name",
        "artist_name",
        *(
            f"{number(f'answer.{name}', max_digits=18)} AS {name}"
            for name in ("duration", "listeners", "playcount")
        ),
    )


def extract_similar_tag_links(responses: DataFrame) -> DataFrame:
    """Return directed links ``(tag_a, tag_b)`` from the latest valid response for each tag."""
    latest_df = _get_latest_valid(responses.filter("tag IS NOT NULL"), "tag")
    return latest_df.selectExpr(
        "tag AS tag_a", f"explode({_distinct_texts_expr('document')}) AS tag_b"
    )


def top_tracks(responses: DataFrame) -> DataFrame:
    """Return the named tracks in each request's latest valid response, with a 1-based ``place``."""
    return (
        _get_latest_per_artist_request(responses)
        .selectExpr("*", "posexplode(document) AS (offset, entry)")
        .selectExpr(
            "response_id",
            "offset + 1 AS place",
            "artist_mbid",
            "artist_name",
            f"{text('entry.name')} AS track_name",
            f"{number('entry.rank', 'INT')} AS rank",
            f"{number('entry.playcount')} AS playcount",
        )
        .filter("track_name IS NOT NULL")
    )


def _get_latest_valid(responses: DataFrame, *request_keys: str) -> DataFrame:
    return get_first_per_group(
        responses.filter("reason IS NULL"), request_keys, [desc("response_id")]
    )


def _get_latest_per_artist_request(responses: DataFrame) -> DataFrame:
    normalized_df = responses.withColumn("artist_mbid", blank_to_null("artist_mbid"))
    return _get_latest_valid(normalized_df, "artist_mbid", "artist_name")


def _distinct_texts_expr(array_expr: str) -> str:
    return f"array_distinct(array_compact(transform({array_expr}, value -> {text('value')})))"


def _select_with_request_keys(
    artist_responses: DataFrame, expression: str
) -> DataFrame:
    return artist_responses.selectExpr(
        "response_id",
        "requested_mbid AS artist_mbid",
        "requested_name AS artist_name",
        expression,
    )
