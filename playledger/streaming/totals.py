"""Streaming jobs that maintain play counts incrementally.

Each play is counted exactly once, in its event-time month, even if it or a duplicate arrives years
late. Each stream therefore stores three numbers per play: user ID, timestamp and fingerprint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.calendar import epoch_to_month, format_month
from playledger.functions.measures import metalness
from playledger.operators.enrich import get_track_durations
from playledger.operators.listeners import count_track_plays, with_listen_duration
from playledger.operators.plays import (
    PLAY_KEY,
    fingerprint,
    filter_valid_timestamps,
    with_fingerprint,
)
from playledger.session import cached
from playledger.sources import logs
from playledger.sources.logs import DEFAULT_FEED, DEFAULT_MAX_DAYS
from playledger.sources.store import read_table
from playledger.sources.versions import Step
from playledger.streaming import outputs
from playledger.streaming.runtime import (
    StaticJoinSide,
    StreamOptions,
    first_copies,
    get_or_init_bucket_count,
    read_stream,
    start,
)


def stream_monthly(
    spark: SparkSession, plays: str, output: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain play counts per calendar month in ``outputs.monthly_plays``."""
    sink = outputs.monthly_plays(spark, output)

    def process_batch(batch_df: DataFrame, txn: Step) -> None:
        with first_copies(batch_df, f"{output}/monthly_plays_seen", txn) as new_df:
            sink.rewrite(
                lambda counts_df: _increment_counts(counts_df, new_df, plays="true"),
                once=txn,
            )

    return start(_read_keyed_plays(spark, plays, options), process_batch, options)


def stream_track_totals(
    spark: SparkSession, plays: str, store: str, output: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain totals per user and track in ``outputs.track_totals``.

    Each batch upserts only the totals it changed. Track durations come from ``store``.
    """
    duration_lookup = StaticJoinSide(
        get_track_durations(read_table(spark, store, "tracks")), "track_mbid"
    )
    sink = outputs.track_totals(
        spark, output, get_or_init_bucket_count(spark, output, options)
    )

    def process_batch(batch_df: DataFrame, txn: Step) -> None:
        with first_copies(batch_df, f"{output}/track_totals_seen", txn) as new_df:
            increments_df, existing_df = sink.beside(count_track_plays(new_df))
            totals_df = (
                increments_df.union(existing_df.select(*increments_df.columns))
                .groupBy("user_id", "track_mbid")
                .agg(
                    expr("sum(my_playcount) my_playcount"),
                    expr("max(last_utc) last_utc"),
                )
            )
            sink.upsert(with_listen_duration(duration_lookup.joined_to(totals_df)), txn)

    stream_df = _read_keyed_plays(spark, plays, options, "track_mbid").filter(
        "track_mbid IS NOT NULL"
    )
    return start(stream_df, process_batch, options)


def stream_genre_share(
    spark: SparkSession,
    log: str,
    output: str,
    options: StreamOptions,
    feed: str = DEFAULT_FEED,
    max_days: int = DEFAULT_MAX_DAYS,
) -> StreamingQuery:
    """Maintain the genre's monthly share of enriched log events in ``outputs.genre_shares``."""
    sink = outputs.genre_shares(spark, output)
    share = metalness(col("metal_plays"), col("plays"))

    def process_batch(batch_df: DataFrame, txn: Step) -> None:
        with cached(logs.parse_log(batch_df, logs.ENRICHED_LOG, max_days)) as parsed_df:
            logs.quarantine_lines(parsed_df, output)
            events_df = logs.get_accepted_events(parsed_df).select(
                "user_id",
                "time_utc",
                fingerprint(*logs.ENRICHED_LOG.fields),
                "is_metal",
            )
            with first_copies(events_df, f"{output}/genre_shares_seen", txn) as new_df:
                counts_df = _increment_counts(
                    sink.read(), new_df, plays="true", metal_plays="is_metal"
                )
                sink.replace(counts_df.select("*", share), txn)

    stream_df = logs.filter_by_feed(read_stream(spark, log, "log_lines", options), feed)
    return start(stream_df, process_batch, options)


def _read_keyed_plays(
    spark: SparkSession, plays: str, options: StreamOptions, *extra_columns: str
) -> DataFrame:
    stream_df = filter_valid_timestamps(read_stream(spark, plays, "plays", options))
    return with_fingerprint(stream_df).select(*PLAY_KEY, *extra_columns)


def _increment_counts(
    counts_df: DataFrame, new_df: DataFrame, **conditions: str
) -> DataFrame:
    """Increment each monthly count by the number of new plays that match its SQL condition."""
    increments_df = new_df.groupBy(epoch_to_month()).agg(
        *(count_if(expr(c)) for c in conditions.values())
    )
    return (
        counts_df.select("month", *conditions)
        .union(increments_df.withColumn("month", format_month()))
        .groupBy("month")
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )
