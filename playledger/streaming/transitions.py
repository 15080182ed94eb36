"""A streaming job that maintains each user's artist transitions.

A late play can fall between any two earlier ones, so all of a user's *steps*, the distinct
``(user_id, time_utc, artist_name)`` rows, must be retained. As per-key streaming state they would
all go through a single task on every play by that user, so they are stored in tables instead.

A batch does not need a full scan. A step's neighbour is either in the same month or is the first
or last step of another month. Each batch therefore reads only its own months and a smaller table
of month boundary steps, pruning both to its users' buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, concat_ws, expr, inline, lit
from pyspark.sql.streaming import StreamingQuery

from playledger import schemas
from playledger.functions.calendar import epoch_to_month, format_month
from playledger.operators.joins import look_up
from playledger.operators.plays import filter_valid_timestamps
from playledger.operators.sequence import artist_steps, with_previous_play
from playledger.session import materialize, run_concurrently, create_snapshot
from playledger.sources.table import Table, bucket, value_filter
from playledger.sources.versions import Step
from playledger.streaming import outputs
from playledger.streaming.runtime import (
    StreamOptions,
    get_or_init_bucket_count,
    read_stream,
    start,
)

_STEP_SCHEMA = schemas.columns(
    user_id=schemas.LONG, time_utc=schemas.LONG, artist_name=schemas.STRING
)
_STEP_STRUCT = "struct(time_utc, artist_name)"


def stream_transitions(
    spark: SparkSession, plays: str, output: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain ``outputs.artist_changes``, correcting transitions affected by late plays."""
    buckets = get_or_init_bucket_count(spark, output, options)
    user_bucket = bucket("user_id", buckets)
    month_and_user_bucket = concat_ws("-", format_month(epoch_to_month()), user_bucket)
    sink = outputs.artist_changes(spark, output, buckets)
    steps_table = Table(
        spark,
        f"{output}/artist_steps",
        _STEP_SCHEMA,
        month_and_user_bucket,
        _STEP_SCHEMA.names,
    )
    boundaries_table = Table(
        spark, f"{output}/month_ends", _STEP_SCHEMA, user_bucket, _STEP_SCHEMA.names
    )

    def process_batch(batch_df: DataFrame, txn: Step) -> None:
        partition_aggs = {
            "steps": collect_set(steps_table.split_by),
            "ends": collect_set(boundaries_table.split_by),
        }
        incoming = create_snapshot(artist_steps(batch_df), **partition_aggs)
        stored_df = steps_table.read(value_filter(incoming.measures["steps"]))
        stored_df = stored_df.union(
            boundaries_table.read(value_filter(incoming.measures["ends"]))
        )
        context_df, _, _ = run_concurrently(
            spark,
            lambda: materialize(_with_neighbouring_steps(incoming.rows, stored_df)),
            lambda: steps_table.append_and_compact(
                incoming.rows, txn, fold=lambda df: df.distinct()
            ),
            lambda: boundaries_table.append_and_compact(
                _get_month_boundary_steps(incoming.rows),
                txn,
                fold=_get_month_boundary_steps,
            ),
        )
        sink.upsert(_build_transition_upserts(context_df), txn)

    stream_df = filter_valid_timestamps(
        read_stream(spark, plays, "plays", options)
    ).select(*_STEP_SCHEMA.names)
    return start(stream_df, process_batch, options)


def _get_month_boundary_steps(steps: DataFrame) -> DataFrame:
    """Return the first and last step for each user and month."""
    boundaries = expr(
        f"array_distinct(array(min({_STEP_STRUCT}), max({_STEP_STRUCT}))) AS ends"
    )
    return (
        steps.groupBy("user_id", epoch_to_month())
        .agg(boundaries)
        .select("user_id", inline("ends"))
    )


def _with_neighbouring_steps(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the incoming steps with the stored steps in and adjacent to each user's time range.

    A redelivered step has both ``arrived`` and ``known`` set. Only the nearest stored step on each
    side of the range is kept; the rest are filtered or partially aggregated before the shuffle.
    """
    time_ranges = create_snapshot(
        incoming_df.groupBy("user_id").agg(
            expr("min(time_utc) AS earliest"), expr("max(time_utc) AS latest")
        )
    )
    return (
        stored_df.withColumn("arrived", lit(False))
        .union(incoming_df.withColumn("arrived", lit(True)))
        .transform(look_up, time_ranges.for_join(), "user_id", "inner")
        .withColumn(
            "side", expr("IF(time_utc < earliest, -1, IF(time_utc > latest, 1, 0))")
        )
        .groupBy("user_id", "side", expr(f"IF(side = 0, {_STEP_STRUCT}, NULL)"))
        .agg(
            expr(f"IF(side < 0, max({_STEP_STRUCT}), min({_STEP_STRUCT})) AS step"),
            expr("any(arrived) AS arrived"),
            expr("any(NOT arrived) AS known"),
        )
        .select("user_id", "step.time_utc", "step.artist_name", "arrived", "known")
    )


def _build_transition_upserts(context_df: DataFrame) -> DataFrame:
    """Build upserts for the steps whose predecessor may have changed.

    Steps that are now transitions are upserted. Stored steps that are not get a tombstone, since
    they may have been transitions before.
    """
    return (
        with_previous_play(context_df, "artist_name", "arrived")
        .withColumn("is_change", expr("(previous.artist_name <> artist_name) IS TRUE"))
        .filter("(arrived OR previous.arrived) AND (is_change OR known)")
        .selectExpr(
            "user_id",
            "time_utc",
            "previous.artist_name AS from_artist",
            "artist_name AS to_artist",
            "NOT is_change AS deleted",
        )
    )
