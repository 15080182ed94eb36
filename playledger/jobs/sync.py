"""Scheduled incremental sync: load plays, look up missing metadata and export the increment."""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playledger import schemas
from playledger.jobs.exports import write_enriched_log
from playledger.jobs.history import get_new_plays, store_artist_ids
from playledger.jobs.metadata import add_artists, add_tracks
from playledger.operators.enrich import ENRICHMENT_INPUT_COLUMNS
from playledger.operators.plays import deduplicate_plays
from playledger.operators.research import fill_artist_ids
from playledger.session import materialize, run_concurrently
from playledger.sources import responses as feeds
from playledger.sources import summaries
from playledger.sources.store import Store, read_table
from playledger.sources.versions import Step

_INCREMENT_SCHEMA = schemas.extend_schema(schemas.PLAYS, resume_from=schemas.LONG)


def sync(
    spark: SparkSession,
    landed: str,
    store: str,
    output: str,
    since: int | None = None,
    skip_metadata: bool = False,
    as_of: datetime | None = None,
) -> None:
    """Load new plays, look up unknown artists and tracks, and export the increment.

    ``landed`` is the landing directory for the feeds. The enriched log at ``output`` receives the
    plays strictly after each listener's pre-run watermark, or strictly after ``since`` if given.

    The watermarks and pending lookups come from the store's summaries, so a run reads only the
    monthly partitions that it appends to or that changed since the last run. A single scan before
    the load yields both the watermarks and the played artists, which are then unioned with the
    artists in the increment.

    Loading advances the watermarks, so new plays are first staged in ``sync_increment``, which is
    cleared only at the very end. If that table is non-empty at startup, the run resumes the staged
    increment and skips the stages that already committed.
    """
    tables = Store(spark, store, as_of).having("plays")
    history = tables.history
    staging_table = tables.table("sync_increment", _INCREMENT_SCHEMA)
    is_resuming = bool(staging_table.versions.current().parts)
    if not is_resuming:
        if not skip_metadata:
            summaries.refresh_watermarks_and_artists(tables)
        staging_table.replace(
            get_new_plays(tables, read_table(spark, landed, feeds.PAGES_FEED), since)
        )
    run_id = staging_table.versions.current().number

    increment_df = staging_table.read()
    played_df = (
        None
        if is_resuming or skip_metadata
        else _get_monthly_artists_after_load(tables, increment_df)
    )
    # Another job may have written the same plays between the interrupted run and this one.
    history.append(
        increment_df.drop("resume_from"),
        Step("sync_plays", run_id),
        distinct=not is_resuming,
    )
    export_df = increment_df.filter("time_utc > resume_from")
    if not skip_metadata:
        export_df = fill_artist_ids(
            export_df, _sync_metadata(tables, landed, run_id, played_df)
        )
    if since is not None:
        export_df = history.read_range(start=since + 1)
    write_enriched_log(
        deduplicate_plays(export_df, *ENRICHMENT_INPUT_COLUMNS), store, output
    )
    staging_table.clear()


def _get_monthly_artists_after_load(store: Store, increment_df: DataFrame) -> DataFrame:
    """Return the artists played in each month, including those in the pending ``increment_df``."""
    existing_df = summaries.played_artists(store).drop("plays")
    return existing_df.union(
        increment_df.withColumn("month", store.history.month).select(
            existing_df.columns
        )
    )


def _read_validated_feed(
    store: Store, landed: str, feed: str
) -> AbstractContextManager[DataFrame]:
    return feeds.screened(read_table(store.spark, landed, feed), feed, store.location)


def _sync_metadata(
    store: Store, landed: str, run_id: int, played_df: DataFrame | None
) -> DataFrame:
    """Add unknown artists and tracks, and return the resolved artist mbids."""
    # Cache the feeds up front: caching from two threads at once causes cache misses and re-parsing.
    with (
        _read_validated_feed(store, landed, feeds.ARTISTS_FEED) as artists_df,
        _read_validated_feed(store, landed, feeds.TRACKS_FEED) as tracks_df,
    ):
        resolved_df, _ = run_concurrently(
            store.spark,
            lambda: _sync_artists(
                store, artists_df, played_df, Step("sync_artists", run_id)
            ),
            lambda: _sync_tracks(store, tracks_df, Step("sync_tracks", run_id)),
        )
    return resolved_df


def _sync_artists(
    store: Store, parsed_df: DataFrame, played_df: DataFrame | None, txn: Step
) -> DataFrame:
    """Add unknown artists, backfill missing mbids in the play history and return those mbids."""
    add_artists(store, feeds.get_latest_artist_responses(parsed_df), txn, played_df)
    resolved_df = materialize(feeds.resolve_artist_ids(parsed_df))
    store_artist_ids(store, resolved_df, txn, played_df)
    return resolved_df


def _sync_tracks(store: Store, parsed_df: DataFrame, txn: Step) -> None:
    add_tracks(store, feeds.get_latest_track_responses(parsed_df), txn)
