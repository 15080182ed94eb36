"""Streaming jobs that load, deduplicate, enrich and export plays."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playledger import schemas
from playledger.jobs.exports import MISSING_NAME_CONDITION, quarantine_missing_names
from playledger.jobs.history import filter_by_watermark, exclude_stored_plays
from playledger.operators.enrich import (
    build_artist_profiles,
    select_enriched_columns,
    build_track_profiles,
)
from playledger.operators.plays import (
    dedupe_plays,
    get_high_water_marks,
    select_play_keys,
    deduplicate_if_skewed,
)
from playledger.session import cached, materialize
from playledger.sources import responses as feeds
from playledger.sources import summaries
from playledger.sources.logs import ENRICHED_LOG, append_log
from playledger.sources.store import Store, read_table
from playledger.sources.table import Table
from playledger.sources.versions import Step
from playledger.streaming import outputs
from playledger.streaming.runtime import (
    StaticJoinSide,
    StreamOptions,
    get_or_init_bucket_count,
    read_stream,
    start,
)

_MARKS = schemas.columns(
    user_id=schemas.LONG, mark=schemas.LONG, resume_from=schemas.LONG
)


def stream_plays(
    spark: SparkSession, pages: str, store: str, options: StreamOptions
) -> StreamingQuery:
    """Incrementally load landed pages into a store's play history.

    Pages arrive newest first and out of order, so an advancing high-water mark would drop plays
    that have yet to arrive. The marks are instead fixed on the first run and stored with the
    checkpoint. Plays are deduplicated against the history table.
    """
    return _start_page_stream(spark, pages, store, options)


def stream_enriched_log(
    spark: SparkSession, pages: str, store: str, output: str, options: StreamOptions
) -> StreamingQuery:
    """Like :func:`stream_plays`, but also append new plays to the enriched log at ``output``.

    A play whose timestamp equals its user's high-water mark is stored but not exported. Metadata
    is loaded from ``store`` once, when the stream starts.
    """
    enrich = _build_enricher(spark, store)

    def export_batch(new_df: DataFrame, txn: Step) -> None:
        with cached(enrich(new_df.filter("time_utc > resume_from"))) as enriched_df:
            quarantine_missing_names(enriched_df, output)
            append_log(
                enriched_df.filter(f"NOT ({MISSING_NAME_CONDITION})"),
                ENRICHED_LOG,
                output,
                txn,
            )

    return _start_page_stream(spark, pages, store, options, export_batch)


def stream_dedupe(
    spark: SparkSession, plays: str, output: str, options: StreamOptions
) -> StreamingQuery:
    """Deduplicate timestamped plays into ``outputs.unique_plays``, however late they arrive."""
    sink = outputs.unique_plays(spark, output)

    def process_batch(batch_df: DataFrame, txn: Step) -> None:
        new_df = dedupe_plays(
            exclude_stored_plays(sink, deduplicate_if_skewed(batch_df))
        )
        sink.append_and_compact(new_df, txn, distinct=True, gathered=True)

    return start(read_stream(spark, plays, "plays", options), process_batch, options)


def stream_enrich(
    spark: SparkSession, plays: str, store: str, output: str, options: StreamOptions
) -> StreamingQuery:
    """Enrich timestamped plays with metadata and append them to ``outputs.enriched_plays``.

    Metadata is loaded from ``store`` once, when the stream starts.
    """
    enrich = _build_enricher(spark, store)
    sink = outputs.enriched_plays(spark, output)
    stream_df = read_stream(spark, plays, "plays", options).filter(
        "time_utc IS NOT NULL"
    )
    return start(
        stream_df,
        lambda batch_df, txn: sink.append_and_compact(enrich(batch_df), txn),
        options,
    )


def stream_unresearched_artists(
    spark: SparkSession, pages: str, store: str, output: str, options: StreamOptions
) -> StreamingQuery:
    """Add each artist missing from ``store`` to ``outputs.artist_queue`` on first occurrence."""
    artists_df = read_table(spark, store, "artists")
    keys = ("artist_mbid", "artist_name")
    artist_lookups = [
        StaticJoinSide(artists_df.select(key).distinct(), key) for key in keys
    ]
    sink = outputs.artist_queue(
        spark, output, get_or_init_bucket_count(spark, output, options)
    )

    def process_batch(batch_df: DataFrame, txn: Step) -> None:
        unmatched_df = (
            feeds.extract_plays(feeds.parse_feed(batch_df, feeds.PAGES_FEED))
            .select(*keys)
            .distinct()
        )
        for lookup in artist_lookups:
            unmatched_df = lookup.joined_to(unmatched_df, "left_anti")
        sink.append_and_compact(sink.unseen(unmatched_df, keys), txn)

    return start(
        read_stream(spark, pages, feeds.PAGES_FEED, options), process_batch, options
    )


def _start_page_stream(
    spark: SparkSession,
    pages: str,
    store: str,
    options: StreamOptions,
    export: Callable[[DataFrame, Step], None] | None = None,
) -> StreamingQuery:
    tables = Store(spark, store).having("plays")
    history = tables.history
    watermarks = Table(spark, f"{options.checkpoint}/marks", _MARKS)
    if not watermarks.includes(init_txn := Step("first_start", 0)):
        watermarks.replace(
            get_high_water_marks(summaries.newest_plays(tables)), init_txn
        )
    watermark_lookup = StaticJoinSide(watermarks.read().drop("mark"), "user_id")

    @lru_cache(maxsize=1)
    def get_attached_keys(*attached_paths: str) -> DataFrame | None:
        """Return the play keys in attached files that a batch could duplicate.

        Cached because attached files are not partitioned by month and cannot be pruned.
        """
        if not attached_paths:
            return None
        keys_df = watermark_lookup.joined_to(select_play_keys(history.read_attached()))
        return materialize(filter_by_watermark(keys_df).drop("resume_from"))

    def process_batch(batch_df: DataFrame, txn: Step) -> None:
        with feeds.screened(batch_df, feeds.PAGES_FEED, store) as parsed_df:
            plays_df = watermark_lookup.joined_to(
                feeds.extract_plays(parsed_df).distinct()
            )
            recent_df = materialize(filter_by_watermark(plays_df))
        new_df = exclude_stored_plays(
            history, recent_df, attached_keys=get_attached_keys(*history.attached())
        )
        # Export before appending: a retried batch would filter out plays that are already stored.
        if export is not None:
            new_df = materialize(new_df)
            export(new_df, txn)
        history.append_and_compact(
            new_df.drop("resume_from"), txn, distinct=True, gathered=True
        )

    return start(
        read_stream(spark, pages, feeds.PAGES_FEED, options), process_batch, options
    )


def _build_enricher(
    spark: SparkSession, store: str
) -> Callable[[DataFrame], DataFrame]:
    artists_df = read_table(spark, store, "artists")
    tags_df = read_table(spark, store, "artist_tags")
    artist_lookup = StaticJoinSide(
        build_artist_profiles(artists_df, tags_df), "artist_mbid"
    )
    track_lookup = StaticJoinSide(
        build_track_profiles(read_table(spark, store, "tracks")), "track_mbid"
    )
    return lambda plays: select_enriched_columns(
        artist_lookup.joined_to(track_lookup.joined_to(plays))
    )
