"""Sink tables that streaming jobs write under their ``output`` folder. Query them with ``read``.

Only the stream that writes a table needs to specify its number of ``buckets``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from playledger.schemas import DOUBLE, BOOLEAN, LONG, PLAYS, STRING, columns
from playledger.sources.table import KeyedTable, MonthlyTable, Table, bucket


def unique_plays(spark: SparkSession, output: str) -> MonthlyTable:
    return MonthlyTable(spark, f"{output}/unique_plays", PLAYS)


def enriched_plays(spark: SparkSession, output: str) -> Table:
    schema = columns(
        user_id=LONG,
        time_utc=LONG,
        artist_name=STRING,
        album_name=STRING,
        tags=STRING,
        duration=LONG,
        listeners=LONG,
        track_name=STRING,
        is_metal=BOOLEAN,
    )
    return Table(spark, f"{output}/enriched_plays", schema)


def artist_queue(spark: SparkSession, output: str, buckets: int = 1) -> Table:
    schema = columns(artist_mbid=STRING, artist_name=STRING)
    partition_expr = bucket("concat_ws(' ', artist_mbid, artist_name)", buckets)
    return Table(spark, f"{output}/artist_queue", schema, partition_expr)


def monthly_plays(spark: SparkSession, output: str) -> Table:
    return Table(spark, f"{output}/monthly_plays", columns(month=STRING, plays=LONG))


def genre_shares(spark: SparkSession, output: str) -> Table:
    schema = columns(month=STRING, plays=LONG, metal_plays=LONG, metalness=DOUBLE)
    return Table(spark, f"{output}/genre_shares", schema)


def track_totals(spark: SparkSession, output: str, buckets: int = 1) -> KeyedTable:
    schema = columns(
        user_id=LONG,
        track_mbid=STRING,
        my_playcount=LONG,
        my_listen_duration=LONG,
        last_utc=LONG,
    )
    return KeyedTable(
        spark, f"{output}/track_totals", schema, ["user_id", "track_mbid"], buckets
    )


def artist_changes(spark: SparkSession, output: str, buckets: int = 1) -> KeyedTable:
    schema = columns(user_id=LONG, time_utc=LONG, from_artist=STRING, to_artist=STRING)
    key = ["user_id", "time_utc", "to_artist"]
    return KeyedTable(spark, f"{output}/artist_changes", schema, key, buckets)
