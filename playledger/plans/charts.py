"""Monthly charts over deduplicated, timestamped plays. Months are UTC, formatted as ``yyyy-MM``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from playledger.operators import charts
from playledger.operators.plays import filter_valid_timestamps
from playledger.operators.series import share_of_month, pivot_series
from playledger.plans.inputs import DEFAULT_ARTIST, load_distinct_plays
from playledger.sources.store import read_table, scan_plays


def plays_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per month."""
    return charts.plays_monthly(load_distinct_plays(spark, data_dir))


def artist_plays_monthly(
    spark: SparkSession, data_dir: str, artist: str = DEFAULT_ARTIST
) -> DataFrame:
    """Count plays of one artist per month."""
    return charts.plays_monthly(load_distinct_plays(spark, data_dir, artist=artist))


def artist_hours_monthly(
    spark: SparkSession, data_dir: str, artist: str = DEFAULT_ARTIST
) -> DataFrame:
    """Return the monthly listening hours for one artist."""
    plays = load_distinct_plays(spark, data_dir, "track_mbid", artist=artist)
    return charts.hours_monthly(plays, read_table(spark, data_dir, "tracks")).drop(
        "plays"
    )


def artist_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly plays and hours for every artist, grouped by lowercase name."""
    plays = load_distinct_plays(spark, data_dir, "artist_name", "track_mbid")
    artist_plays = plays.filter("artist_name IS NOT NULL").withColumn(
        "artist", lower("artist_name")
    )
    return charts.hours_monthly(
        artist_plays, read_table(spark, data_dir, "tracks"), "artist"
    )


def plays_by_label_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per month and genre label. This is the main chart."""
    plays = load_distinct_plays(spark, data_dir, "artist_mbid")
    return charts.count_plays_by_label(plays, read_table(spark, data_dir, "artists"))


def plays_by_label_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot :func:`plays_by_label_monthly` to one column per label, for charting tools."""
    column_names = {True: "metal_plays", False: "other_plays"}
    return pivot_series(
        plays_by_label_monthly(spark, data_dir), "is_metal", column_names, "plays"
    ).fillna(0)


def artists_by_label_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct artists played per month and genre label."""
    plays = filter_valid_timestamps(scan_plays(spark, data_dir))
    return charts.count_artists_by_label(plays, read_table(spark, data_dir, "artists"))


def artist_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's percentage of the labelled artists played in each month."""
    chart = artists_by_label_monthly(spark, data_dir)
    return chart.select("month", "is_metal", share_of_month("artists").alias("pct"))


def hours_by_label_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listening hours per month and genre label."""
    return _load_time_by_label(spark, data_dir).select("month", "is_metal", "hours")


def duration_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's listening time in ms and its percentage of the month's labelled total."""
    chart = _load_time_by_label(spark, data_dir)
    return chart.selectExpr("month", "is_metal", "duration", "hours_pct AS pct")


def genre_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre's percentage of all plays in each month, including unlabelled plays."""
    plays = load_distinct_plays(spark, data_dir, "artist_mbid")
    chart = charts.pivot_label_counts(plays, read_table(spark, data_dir, "artists"))
    return chart.select("month", "metalness")


def listener_label_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly genre chart for each listener, with one column per label."""
    plays = load_distinct_plays(spark, data_dir, "artist_mbid")
    return charts.pivot_label_counts(
        plays, read_table(spark, data_dir, "artists"), "user_id"
    )


def top_track_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played track of each month."""
    return charts.top_track_monthly(
        load_distinct_plays(spark, data_dir, "track_name", "artist_name")
    )


def top_tags_monthly(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the most played tags of each month, covering all genres rather than a single label."""
    plays = load_distinct_plays(spark, data_dir, "artist_mbid")
    return charts.top_tags_monthly(
        plays, read_table(spark, data_dir, "artist_tags"), limit
    )


def metadata_coverage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays in each month that have ids, a label, tags and a duration."""
    metadata_tables = (
        read_table(spark, data_dir, name)
        for name in ("artists", "artist_tags", "tracks")
    )
    plays = load_distinct_plays(spark, data_dir, "artist_mbid", "track_mbid")
    return charts.coverage_monthly(plays, *metadata_tables)


def _load_time_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = load_distinct_plays(spark, data_dir, "artist_mbid", "track_mbid")
    artists = read_table(spark, data_dir, "artists")
    tracks = read_table(spark, data_dir, "tracks")
    return charts.listening_time_by_label(plays, artists, tracks)
