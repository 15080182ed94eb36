"""Plans that inspect the play history or preview the results of its load and repair jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, expr, lit

from playledger import schemas
from playledger.jobs import history, setup
from playledger.operators import enrich, plays
from playledger.operators.ranking import get_top_n
from playledger.plans.inputs import DEFAULT_TIME, load_distinct_plays
from playledger.session import new_scratch_path, create_snapshot
from playledger.sources import responses as feeds
from playledger.sources.store import (
    Store,
    read_table,
    scan_latest_plays,
    scan_plays,
    table_path,
    create_shallow_clone,
)
from playledger.sources.table import month_range_filter


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store and report the row count and non-null count for each table column."""
    store_path = new_scratch_path(spark)
    setup.create_store(spark, store_path, data_dir)
    reports = (
        _build_completeness_report(name, read_table(spark, store_path, name))
        for name in schemas.STORED_TABLES
    )
    return reduce(DataFrame.union, reports)


def init_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history produced by an initial load of the landed pages."""
    store_path = new_scratch_path(spark)
    history.init_history(spark, table_path(data_dir, feeds.PAGES_FEED), store_path)
    return scan_plays(spark, store_path)


def update_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after an incremental load.

    Empty MBIDs are converted to null, and new plays are flagged as ``added``.
    """
    store_path = create_shallow_clone(spark, data_dir, "plays")
    existing_df = plays.nullify_empty_mbids(scan_plays(spark, store_path))
    added_df = history.update_history(
        spark, table_path(data_dir, feeds.PAGES_FEED), store_path
    )
    return existing_df.withColumn("added", lit(False)).union(
        added_df.withColumn("added", lit(True))
    )


def backfill_history(
    spark: SparkSession, data_dir: str, since: int = DEFAULT_TIME
) -> DataFrame:
    """Backfill from ``since`` and report row counts for each user and month with new plays."""
    store_path = create_shallow_clone(spark, data_dir, "plays")
    added_df = history.update_history(
        spark, table_path(data_dir, feeds.PAGES_FEED), store_path, since
    )
    history_table = Store(spark, store_path).history
    month_col = history_table.month.alias("month")
    added_counts_df = added_df.groupBy("user_id", month_col).agg(
        expr("count(*) AS added")
    )
    grouped_history = history_table.read(month_range_filter(since, None)).groupBy(
        "user_id", month_col
    )
    return added_counts_df.join(
        grouped_history.agg(expr("count(*) AS rows_after")), ["user_id", "month"]
    )


def dedupe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after removing duplicate rows."""
    store_path = create_shallow_clone(spark, data_dir, "plays")
    history.dedupe_history(spark, store_path)
    return scan_plays(spark, store_path)


def rewind_history(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_TIME
) -> DataFrame:
    """Return the history after deleting all plays at or after ``cutoff``."""
    store_path = create_shallow_clone(spark, data_dir, "plays")
    history.rewind_history(spark, store_path, cutoff)
    return scan_plays(spark, store_path)


def backfill_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with missing artist MBIDs ``filled`` from name lookup responses."""
    store_path = create_shallow_clone(spark, data_dir, "plays")
    return history.backfill_artist_ids(
        spark, table_path(data_dir, feeds.ARTISTS_FEED), store_path
    )


def audit_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each poll's missing pages and the timestamp from which to refetch its plays."""
    store_path = create_shallow_clone(spark, data_dir, "plays")
    pages_path = table_path(data_dir, feeds.PAGES_FEED)
    return history.audit_polls(spark, pages_path, store_path, new_scratch_path(spark))


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest stored timestamp, from which the next poll resumes."""
    return plays.get_high_water_marks(scan_plays(spark, data_dir))


def latest_plays(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the latest rows exactly as stored, to inspect the last load before a rollback."""
    tiebreaker_columns = [name for name in schemas.PLAYS.names if name != "time_utc"]
    latest_df = scan_latest_plays(spark, data_dir, limit)
    return get_top_n(
        latest_df, [desc_nulls_last("time_utc"), *tiebreaker_columns], limit
    )


def preview_with_artist(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return a sample of plays with artist details, to check the join to the lookup table."""
    sample_snapshot = create_snapshot(
        plays.take_distinct_plays(scan_plays(spark, data_dir), limit)
    )
    artists_df = sample_snapshot.thin(
        read_table(spark, data_dir, "artists"), "artist_mbid"
    )
    return enrich.with_artist_details(sample_snapshot.rows, artists_df).selectExpr(
        *schemas.PLAYS.names,
        "timestamp_seconds(time_utc) AS played_at",
        "known_name",
        *enrich.ARTIST_DETAIL_COLUMNS,
    )


def enrich_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a wide table of plays enriched with artist tags, track details and the genre flag."""
    artists_df = read_table(spark, data_dir, "artists")
    tracks_df = read_table(spark, data_dir, "tracks")
    return enrich.enrich_plays(
        load_distinct_plays(spark, data_dir, *enrich.ENRICHMENT_INPUT_COLUMNS),
        enrich.build_artist_profiles(
            artists_df, read_table(spark, data_dir, "artist_tags")
        ),
        enrich.build_track_profiles(tracks_df),
    )


def _build_completeness_report(name: str, df: DataFrame) -> DataFrame:
    non_null_counts_sql = ", ".join(
        f"'{column}', count(`{column}`)" for column in df.columns
    )
    return (
        df.selectExpr("count(*) AS row_count", f"map({non_null_counts_sql}) AS counts")
        .selectExpr("row_count", "explode(counts) AS (column_name, filled)")
        .selectExpr(f"'{name}' AS table_name", "column_name", "row_count", "filled")
    )
