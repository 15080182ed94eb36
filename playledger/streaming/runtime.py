"""Shared source, trigger and state handling for the streaming jobs.

Duplicates can arrive years late, so no watermark could safely evict state. State is therefore kept
in tables, and each micro-batch reads only the partitions it touches. Each micro-batch runs as a
regular batch job: duplicates are combined before the shuffle, and skewed keys are split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr
from pyspark.sql.streaming import StreamingQuery

from playledger import schemas
from playledger.operators.plays import PLAY_KEY
from playledger.session import cached, create_snapshot
from playledger.sources.folders import Folder
from playledger.sources.table import MonthlyTable
from playledger.sources.versions import Step

_PLAY_KEY_SCHEMA = schemas.columns(**dict.fromkeys(PLAY_KEY, schemas.LONG))


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming job.

    ``checkpoint`` is a dedicated folder on shared storage. Each micro-batch reads at most
    ``files_per_batch`` files. With a trigger ``interval``, such as ``"1 minute"``, the stream keeps
    running; without one it stops after processing the available files. Tables looked up by user
    or artist are hashed into ``buckets``, a count that is fixed on the first run.
    """

    checkpoint: str
    files_per_batch: int = 1000
    interval: str | None = None
    buckets: int = 64


class StaticJoinSide:
    """The static side of a stream-static join, materialized once when the stream starts."""

    def __init__(self, df: DataFrame, key: str):
        self._whole = create_snapshot(df)
        self._key = key

    def joined_to(self, batch_df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``batch_df`` to the static side, broadcasting that side if it is small.

        A large side is filtered to the batch's keys before the shuffle, and the join is salted:
        each key gets one salt value (``lane``) per shuffle partition's worth of its batch rows.
        """
        if self._whole.is_small():
            return batch_df.join(self._whole.for_join(), self._key, how)
        key_counts = create_snapshot(
            batch_df.groupBy(self._key).count(), total=F.sum("count")
        )
        num_partitions = int(
            batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = ceil(
            col("count") * num_partitions / (key_counts.measures["total"] or 1)
        ).alias("lanes")
        # Safe to broadcast: there are always fewer hot keys than shuffle partitions.
        hot_keys = broadcast(
            key_counts.rows.select(col(self._key).alias("hot"), num_salts).filter(
                "lanes > 1"
            )
        )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            joined_df = df.join(hot_keys, expr(f"{self._key} <=> hot"), "left").fillna(
                {"lanes": 1}
            )
            return joined_df.selectExpr(*df.columns, f"{salt_expr} AS lane")

        salted_static_df = add_salt(
            key_counts.thin(self._whole.rows, self._key),
            "explode(sequence(0, lanes - 1))",
        )
        salted_batch_df = add_salt(
            batch_df, "pmod(xxhash64(*, spark_partition_id()), lanes)"
        )
        return salted_batch_df.join(salted_static_df, [self._key, "lane"], how).drop(
            "lane"
        )


def read_stream(
    spark: SparkSession, path: str, table_name: str, options: StreamOptions
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(schemas.TABLES[table_name])
    return reader.option("maxFilesPerTrigger", options.files_per_batch).parquet(path)


def get_or_init_bucket_count(
    spark: SparkSession, output: str, options: StreamOptions
) -> int:
    """Return the bucket count of the tables under ``output``, persisting it on the first run."""
    folder = Folder(spark, output)
    if not folder.has("_buckets"):
        folder.publish_text("_buckets", str(options.buckets))
    return int(folder.read_text("_buckets"))


@contextmanager
def first_copies(plays: DataFrame, memory: str, step: Step) -> Iterator[DataFrame]:
    """Yield the distinct ``plays`` whose ``PLAY_KEY`` is not in the state table at ``memory``.

    The keys are committed only after the ``with`` block succeeds, so a retried batch yields the
    same plays until all of the block's writes have been committed.
    """
    state_table = MonthlyTable(plays.sparkSession, memory, _PLAY_KEY_SCHEMA)
    with cached(state_table.unseen(plays.distinct(), PLAY_KEY)) as new_df:
        yield new_df
        state_table.append_and_compact(new_df.select(*PLAY_KEY), step)


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Step], object],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, txn)`` for each micro-batch.

    ``write_batch`` must pass ``once=txn`` to every write. Spark can replay a batch after a
    restart, and the transaction keeps those writes idempotent.
    """
    spark = stream_df.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # AQE is disabled in the stream's session. Rebind to the caller's, which can split hot keys.
        write_batch(
            schemas.create_empty_df(spark, batch_df.schema).union(batch_df),
            Step(f"stream {query_id}", batch_id),
        )

    writer = stream_df.writeStream.foreachBatch(on_batch)
    writer = writer.option("checkpointLocation", f"{options.checkpoint}/progress")
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start()
