"""Plans that replay a full table through a streaming job in micro-batches and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.session import new_scratch_path
from playledger.sources.logs import read_log
from playledger.sources.responses import PAGES_FEED
from playledger.sources.store import Store, read_table, scan_plays, create_shallow_clone
from playledger.streaming import loading, outputs, totals, transitions
from playledger.streaming.replay import replay


def stream_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw pages and return the plays appended to the history."""
    store_path = create_shallow_clone(spark, data_dir, "plays")
    history = Store(spark, store_path).history
    start_version = history.versions.current()
    replay(read_table(spark, data_dir, PAGES_FEED), loading.stream_plays, store_path)
    return history.read_appended(since=start_version)


def stream_enriched_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw pages and return the enriched log lines from all incremental exports."""
    store_path = create_shallow_clone(
        spark, data_dir, "plays", "artists", "artist_tags", "tracks"
    )
    output_path = new_scratch_path(spark)
    replay(
        read_table(spark, data_dir, PAGES_FEED),
        loading.stream_enriched_log,
        store_path,
        output_path,
    )
    return read_log(spark, output_path)


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate timestamped plays, keeping the first no matter how late duplicates arrive."""
    output_path = new_scratch_path(spark)
    replay(scan_plays(spark, data_dir), loading.stream_dedupe, output_path)
    return outputs.unique_plays(spark, output_path).read()


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming timestamped play with tags, track metadata and the genre flag."""
    output_path = new_scratch_path(spark)
    replay(scan_plays(spark, data_dir), loading.stream_enrich, data_dir, output_path)
    return outputs.enriched_plays(spark, output_path).read()


def stream_unresearched_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated queue of unknown artists found in incoming pages."""
    output_path = new_scratch_path(spark)
    pages_df = read_table(spark, data_dir, PAGES_FEED)
    replay(pages_df, loading.stream_unresearched_artists, data_dir, output_path)
    return outputs.artist_queue(spark, output_path).read()


def stream_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly play counts, updated incrementally as plays arrive."""
    output_path = new_scratch_path(spark)
    replay(scan_plays(spark, data_dir), totals.stream_monthly, output_path)
    return outputs.monthly_plays(spark, output_path).read()


def stream_track_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play count and listening time per listener and track, maintained by upserts."""
    output_path = new_scratch_path(spark)
    replay(
        scan_plays(spark, data_dir), totals.stream_track_totals, data_dir, output_path
    )
    return outputs.track_totals(spark, output_path).read()


def stream_log_genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly genre share, updated incrementally from enriched log lines."""
    output_path = new_scratch_path(spark)
    replay(
        read_table(spark, data_dir, "log_lines"), totals.stream_genre_share, output_path
    )
    return outputs.genre_shares(spark, output_path).read().drop("metal_plays")


def stream_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's artist transitions, accounting for out-of-order plays."""
    output_path = new_scratch_path(spark)
    replay(scan_plays(spark, data_dir), transitions.stream_transitions, output_path)
    return outputs.artist_changes(spark, output_path).read()
