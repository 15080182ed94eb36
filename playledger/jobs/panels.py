"""Per-listener and per-index dashboards, bucketed by owner for efficient point lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playledger import schemas
from playledger.jobs.indexing import event_table, index_enriched_log, index_play_log
from playledger.operators import panels
from playledger.operators.plays import PLAY_KEY, fingerprint, filter_by_listeners
from playledger.session import materialize
from playledger.sources import logs
from playledger.sources.logs import DEFAULT_FEED, DEFAULT_MAX_DAYS
from playledger.sources.store import read_table, scan_distinct_plays
from playledger.sources.table import Table, bucket, bucket_filter

_NUM_BUCKETS = 64
_OWNER_KEY_TYPES = {"user_id": schemas.LONG, "index_name": schemas.STRING}
_PANEL_COLUMN_TYPES = {
    **dict.fromkeys(["panel", "period", "item"], schemas.STRING),
    "amount": schemas.DOUBLE,
    "detail": schemas.STRING,
    "position": schemas.LONG,
}
_NAME_COLUMNS = ("artist_name", "track_name")


def listener_dashboards(
    spark: SparkSession,
    store: str,
    artist: str,
    output: str,
    listeners: list[int] | None = None,
) -> DataFrame:
    """Overwrite the artist, genre and year dashboards of ``listeners`` (default: all).

    Other listeners' panels are left unchanged. Returns the new panels.
    """
    plays_df = scan_distinct_plays(
        spark, store, ("artist_mbid", "track_mbid", *_NAME_COLUMNS)
    )
    owner_plays_df = materialize(
        filter_by_listeners(plays_df, listeners).withColumn("owner", col("user_id"))
    )
    artists_df = read_table(spark, store, "artists")
    tracks_df = read_table(spark, store, "tracks")
    panels_df = panels.build_play_panels(
        owner_plays_df, artists_df, tracks_df, artist
    ).union(panels.build_top_track_panel(owner_plays_df))
    return _overwrite_panels(panels_df, output, "user_id", listeners)


def index_dashboards(
    spark: SparkSession,
    log: str,
    store: str,
    artist: str,
    output: str,
    feed: str = DEFAULT_FEED,
    index: str | None = None,
    max_days: int = DEFAULT_MAX_DAYS,
) -> DataFrame:
    """Index a feed's new lines in both log formats under ``output``, and refresh the dashboards."""
    for index_log in index_play_log, index_enriched_log:
        index_log(spark, log, output, feed, index, max_days)
    return refresh_index_dashboards(spark, store, artist, output, index)


def refresh_index_dashboards(
    spark: SparkSession, store: str, artist: str, output: str, index: str | None = None
) -> DataFrame:
    """Rebuild the panels of ``index`` (default: all) from the events under ``output``.

    Play events are joined to the labels in ``store``. Top tracks, monthly play counts and genre
    share are computed from the enriched events. Events without an index are excluded.
    """

    def read_events(log_format: logs.LogFormat, *columns: str) -> DataFrame:
        events_df = logs.filter_by_feed(
            event_table(spark, output, log_format).read(), None, index
        )
        keyed_df = events_df.filter("index_name IS NOT NULL").select(
            "*", fingerprint(*log_format.fields)
        )
        return materialize(
            keyed_df.selectExpr("index_name AS owner", *PLAY_KEY, *columns).distinct()
        )

    plays_df = read_events(logs.PLAY_LOG, "artist_mbid", "duration", *_NAME_COLUMNS)
    enriched_df = read_events(logs.ENRICHED_LOG, "is_metal", *_NAME_COLUMNS)
    panels_df = panels.union_panels(
        panels.build_play_panels(
            plays_df, read_table(spark, store, "artists"), None, artist
        ),
        panels.build_top_track_panel(enriched_df),
        panels.build_monthly_panels(enriched_df),
    )
    return _overwrite_panels(
        panels_df, output, "index_name", None if index is None else [index]
    )


def read_listener_panels(spark: SparkSession, output: str, user_id: int) -> DataFrame:
    """Read the stored panels for one listener."""
    return _read(spark, output, "user_id", [user_id])


def read_index_panels(spark: SparkSession, output: str, index: str) -> DataFrame:
    """Read the stored panels for one index."""
    return _read(spark, output, "index_name", [index])


def _panel_table(spark: SparkSession, output: str, owner_column: str) -> Table:
    """Return the panel table, bucketed and clustered by owner for Parquet data skipping."""
    schema = schemas.columns(
        **{owner_column: _OWNER_KEY_TYPES[owner_column]}, **_PANEL_COLUMN_TYPES
    )
    return Table(
        spark,
        f"{output}/panels_by_{owner_column}",
        schema,
        bucket(owner_column, _NUM_BUCKETS),
        [owner_column],
    )


def _read(
    spark: SparkSession, output: str, owner_column: str, owners: Sequence | None
) -> DataFrame:
    table = _panel_table(spark, output, owner_column)
    if owners is None:
        return table.read()
    return table.read(bucket_filter(owners, _NUM_BUCKETS)).filter(
        col(owner_column).isin(list(owners))
    )


def _overwrite_panels(
    panels_df: DataFrame, output: str, owner_column: str, owners: Sequence | None
) -> DataFrame:
    table = _panel_table(panels_df.sparkSession, output, owner_column)
    renamed_df = panels_df.withColumnRenamed("owner", owner_column)
    if owners is None:
        table.replace(renamed_df)
    else:
        is_other_owner = ~col(owner_column).isin(list(owners))
        table.rewrite(
            lambda existing_df: existing_df.filter(is_other_owner).union(renamed_df),
            bucket_filter(owners, _NUM_BUCKETS),
        )
    return _read(panels_df.sparkSession, output, owner_column, owners)
