"""Queries that read back exported files, index logs and build dashboards from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger import schemas
from playledger.jobs import dashboards, exports, indexing, panels
from playledger.jobs.sync import sync
from playledger.operators.plays import year_range
from playledger.plans.inputs import DEFAULT_ARTIST, DEFAULT_TIME, DEFAULT_YEAR
from playledger.session import new_scratch_path
from playledger.sources.logs import DEFAULT_FEED, DEFAULT_MAX_DAYS, read_log
from playledger.sources.lookups import read_lookup
from playledger.sources.store import table_path, create_shallow_clone


def export_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full history with track durations as ``key=value`` lines, by listener."""
    output_path = new_scratch_path(spark)
    exports.export_play_log(spark, data_dir, output_path)
    return read_log(spark, output_path)


def export_enriched_log(
    spark: SparkSession, data_dir: str, after: int = DEFAULT_TIME
) -> DataFrame:
    """Export plays later than ``after`` as lines with tags, track details and the genre flag."""
    output_path = new_scratch_path(spark)
    exports.export_enriched_log(spark, data_dir, output_path, after)
    return read_log(spark, output_path)


def sync_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a scheduled sync of plays and metadata end to end and return the exported lines."""
    table_names = ("plays", "artists", "artist_tags", "similar_artists", "tracks")
    output_path = new_scratch_path(spark)
    sync(
        spark,
        data_dir,
        create_shallow_clone(spark, data_dir, *table_names),
        output_path,
    )
    return read_log(spark, output_path)


def export_artist_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all artists as a CSV lookup and read it back with the table schema."""
    return _round_trip_csv(spark, data_dir, "artists")


def export_track_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all track details as a CSV lookup and read it back with the table schema."""
    return _round_trip_csv(spark, data_dir, "tracks")


def index_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the received play-log lines into typed events."""
    return indexing.index_play_log(
        spark, _get_log_path(data_dir), new_scratch_path(spark)
    ).drop("index_name")


def index_enriched_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the received enriched-log lines into typed events."""
    events = indexing.index_enriched_log(
        spark, _get_log_path(data_dir), new_scratch_path(spark)
    )
    return events.drop("index_name")


def accept_backfill(
    spark: SparkSession, data_dir: str, max_days: int = DEFAULT_MAX_DAYS
) -> DataFrame:
    """Return each line's event time and status, accepting data up to ``max_days`` late."""
    validated_lines = indexing.accept_lines(
        spark, _get_log_path(data_dir), new_scratch_path(spark), max_days
    )
    return validated_lines.select(
        "line_id", "index_name", "source_type", "event_time", "verdict"
    )


def search_log(
    spark: SparkSession,
    data_dir: str,
    feed: str = DEFAULT_FEED,
    index: str = "music",
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Search the accepted log lines by feed, index and year."""
    output_path = new_scratch_path(spark)
    indexing.accept_lines(spark, _get_log_path(data_dir), output_path)
    matching_lines = indexing.search_lines(
        spark, output_path, feed, index, *year_range(year)
    )
    return matching_lines.select("line_id", "user_id", "event_time", "line")


def genre_dashboard_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four monthly genre charts from the play log and a fresh artist lookup export."""
    lookup_path = new_scratch_path(spark)
    exports.export_lookup(spark, data_dir, "artists", lookup_path)
    return dashboards.genre_dashboard(
        spark, _get_log_path(data_dir), lookup_path, new_scratch_path(spark)
    )


def artist_dashboard_from_log(
    spark: SparkSession, data_dir: str, artist: str = DEFAULT_ARTIST
) -> DataFrame:
    """Build all six dashboard panels for one artist from the play log."""
    return dashboards.artist_dashboard(
        spark, _get_log_path(data_dir), artist, new_scratch_path(spark)
    )


def year_dashboard_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's artists by plays and by hours, using the play log."""
    return dashboards.year_dashboard(
        spark, _get_log_path(data_dir), new_scratch_path(spark)
    )


def dashboards_from_index(
    spark: SparkSession, data_dir: str, artist: str = DEFAULT_ARTIST
) -> DataFrame:
    """Build all dashboards and monthly reports for each index from its stored events."""
    return panels.index_dashboards(
        spark, _get_log_path(data_dir), data_dir, artist, new_scratch_path(spark)
    )


def _get_log_path(data_dir: str) -> str:
    return table_path(data_dir, "log_lines")


def _round_trip_csv(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    output_path = new_scratch_path(spark)
    exports.export_lookup(spark, data_dir, table, output_path)
    return read_lookup(spark, output_path, schemas.STORED_TABLES[table])
