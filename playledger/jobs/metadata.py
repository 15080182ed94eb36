"""Populate the metadata tables from raw API responses. Existing rows are never updated."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType

from playledger import schemas
from playledger.operators import profiles
from playledger.operators.ranking import with_row_number, with_position
from playledger.operators.research import resolve_artists, find_unresearched_tracks
from playledger.session import materialize, run_concurrently
from playledger.sources import responses as feeds
from playledger.sources import summaries
from playledger.sources.quarantine import quarantine_rejects
from playledger.sources.store import (
    Store,
    read_parquet,
    read_table,
    scan_distinct_plays,
)
from playledger.sources.table import Table
from playledger.sources.versions import Step

_ARTIST_METADATA_SCHEMA = schemas.without(
    schemas.ARTISTS, "id", "created_date", "is_metal"
)

# Results of the latest artist lookup, staged before they are applied to the target tables.
_ARTIST_LOOKUP_SCHEMA = schemas.extend_schema(
    _ARTIST_METADATA_SCHEMA,
    response_id=schemas.LONG,
    requested_mbid=schemas.STRING,
    requested_name=schemas.STRING,
    tags=ArrayType(schemas.STRING),
    similar=ArrayType(schemas.STRING),
    status=schemas.STRING,
)

_ARTIST_TABLES = ("artists", "artist_tags", "similar_artists")


def refresh_artists(
    spark: SparkSession, responses: str, store: str, as_of: datetime | None = None
) -> DataFrame:
    """Store the details, tags and similar artists of played artists that have no metadata yet.

    Returns each such artist with its lookup result, status and the number of rows added.
    """
    tables = Store(spark, store, as_of).having("plays")
    raw_df = read_parquet(spark, responses, feeds.ARTISTS_FEED)
    with feeds.screened(raw_df, feeds.ARTISTS_FEED, store) as parsed_df:
        lookup_df = add_artists(tables, feeds.get_latest_artist_responses(parsed_df))
    return lookup_df.selectExpr(
        "requested_mbid",
        "requested_name",
        "artist_mbid",
        "artist_name",
        "status",
        "IF(status = 'added', size(tags), 0L) AS tags_added",
        "IF(status = 'added', size(similar), 0L) AS similar_added",
    )


def refresh_tracks(
    spark: SparkSession, responses: str, store: str, as_of: datetime | None = None
) -> DataFrame:
    """Store and return the duration and popularity of played tracks that have no metadata yet."""
    tables = Store(spark, store, as_of).having("plays")
    raw_df = read_parquet(spark, responses, feeds.TRACKS_FEED)
    with feeds.screened(raw_df, feeds.TRACKS_FEED, store) as parsed_df:
        return add_tracks(tables, feeds.get_latest_track_responses(parsed_df))


def ingest_artists(spark: SparkSession, responses: str, store: str) -> DataFrame:
    """Return the latest parsed response to each artist request, quarantining invalid responses."""
    raw_df = read_parquet(spark, responses, feeds.ARTISTS_FEED)
    with feeds.screened(raw_df, feeds.ARTISTS_FEED, store) as parsed_df:
        return materialize(
            feeds.get_latest_artist_responses(parsed_df).drop("tags", "similar")
        )


def ingest_similar_tags(
    spark: SparkSession, responses: str, store: str, as_of: datetime | None = None
) -> None:
    """Rebuild the ``similar_tags`` table from the raw tag responses.

    Otherwise valid responses that lack the requested tag are quarantined with reason ``no_tag``.
    """
    with feeds.screened(
        read_parquet(spark, responses, feeds.TAGS_FEED), feeds.TAGS_FEED, store
    ) as parsed_df:
        untagged_df = parsed_df.filter("reason IS NULL AND tag IS NULL")
        rejects_df = feeds.get_quarantine_rows(
            untagged_df.withColumn("reason", lit("no_tag")), feeds.TAGS_FEED
        )
        quarantine_rejects(store, feeds.TAGS_FEED, rejects_df)
        links_df = with_position(
            feeds.extract_similar_tag_links(parsed_df), ["tag_a", "tag_b"], "id"
        )
    Store(spark, store, as_of).table("similar_tags").replace(links_df)


def ingest_artist_top_tracks(
    spark: SparkSession, responses: str, store: str, as_of: datetime | None = None
) -> DataFrame:
    """Rebuild the ``artist_top_tracks`` table from the raw responses.

    Returns the rows with their source response id and their position within that response.
    """
    raw_df = read_parquet(spark, responses, feeds.TOP_TRACKS_FEED)
    with feeds.screened(raw_df, feeds.TOP_TRACKS_FEED, store) as parsed_df:
        top_tracks_df = with_position(
            feeds.top_tracks(parsed_df), ["response_id", "place"], "id"
        )
    table = Store(spark, store, as_of).table("artist_top_tracks")
    table.replace(top_tracks_df.drop("response_id", "place"))
    return top_tracks_df.drop("id")


def build_albums(spark: SparkSession, store: str) -> DataFrame:
    """Rebuild the ``albums`` table from the play history, as albums are never fetched from the API."""
    tables = Store(spark, store).having("plays")
    columns = ("album_mbid", "album_name", "artist_name", "track_mbid")
    plays_df = scan_distinct_plays(spark, store, columns)
    albums_table = tables.table("albums")
    albums_table.replace(profiles.albums(plays_df, tables.table("tracks").read()))
    return albums_table.read()


def validate_feeds(spark: SparkSession, landed: str, store: str) -> None:
    """Validate the five feeds in the ``landed`` directory and quarantine invalid documents."""

    def validate_feed(feed: str) -> None:
        parsed_df = feeds.parse_feed(read_table(spark, landed, feed), feed)
        quarantine_rejects(store, feed, feeds.get_quarantine_rows(parsed_df, feed))

    run_concurrently(spark, *(partial(validate_feed, feed) for feed in feeds.FEEDS))


def add_artists(
    store: Store,
    responses_df: DataFrame,
    once: Step | None = None,
    played_df: DataFrame | None = None,
) -> DataFrame:
    """Look up unknown artists, append the results to the three artist tables and return them.

    ``played_df`` holds the artists in the play history and defaults to the stored summary.

    The three tables cannot be updated atomically, so the results are staged first. If a previous
    run applied its results only partially, this run completes it instead of starting a new lookup.
    """
    staging_table = store.table("artist_research", _ARTIST_LOOKUP_SCHEMA)
    tables = [store.table(name) for name in _ARTIST_TABLES]

    def get_staged_txn() -> Step:
        return Step("artist_research", staging_table.versions.current().number)

    previous_txn = get_staged_txn()
    is_incomplete = previous_txn.number > 0 and not all(
        table.includes(previous_txn) for table in tables
    )
    if not is_incomplete and not staging_table.includes(once):
        played_df = summaries.played_artists(store) if played_df is None else played_df
        staging_table.replace(
            resolve_artists(played_df, store.table("artists").read(), responses_df),
            once,
        )

    added_df = staging_table.read().filter("status = 'added'")
    batches = [
        (added_df.select("response_id", *_ARTIST_METADATA_SCHEMA.names), []),
        (feeds.extract_artist_tags(added_df), ["tag"]),
        (feeds.extract_similar_artists(added_df), ["similar_artist_name"]),
    ]
    append_tasks = [
        partial(_append_with_ids, table, rows, tie_breaks, get_staged_txn())
        for table, (rows, tie_breaks) in zip(tables, batches)
    ]
    run_concurrently(store.spark, *append_tasks)
    return staging_table.read()


def add_tracks(
    store: Store, responses_df: DataFrame, once: Step | None = None
) -> DataFrame:
    """Append the responses for played tracks that have no metadata yet, and return the new rows."""
    tracks_table = store.table("tracks")
    missing_df = find_unresearched_tracks(
        summaries.played_tracks(store), tracks_table.read()
    )
    previous_version = tracks_table.versions.current()
    _append_with_ids(
        tracks_table, responses_df.join(missing_df, "track_mbid", "left_semi"), [], once
    )
    return tracks_table.read_appended(previous_version)


def _append_with_ids(
    table: Table, rows: DataFrame, tie_breaks: Sequence[str], once: Step | None
) -> None:
    """Append ``rows`` in response order, with sequential ids starting after the current maximum."""
    if table.includes(once):
        return
    max_id = table.read().agg(F.max("id")).first()[0] or 0
    numbered_df = with_row_number(
        rows.orderBy("response_id", *tie_breaks), "id", first=max_id + 1
    )
    table.append(numbered_df.drop("response_id"), once)
