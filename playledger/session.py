"""Spark session setup and helpers for checkpointing and caching intermediate results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from playledger.sources.folders import Folder

# Tuning only: results do not depend on these settings or on the session time zone.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024


def build_session(
    app_name: str = "playledger",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` overrides them."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss.

    Uses ``spark.checkpoint.dir``, falling back to an application-specific directory on the default
    file system. Clusters whose default file system is local disk must configure it explicitly.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        checkpoint_dir = Folder(
            spark, f"/tmp/playledger-{sc.applicationId}"
        ).full_name()
        if (
            checkpoint_dir.startswith("file:")
            and sc.master.partition("[")[0] != "local"
        ):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/playledger-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Use instead of :func:`materialize` for iterative self-joins.

    A checkpoint inherits Spark's size estimate, and joins multiply estimates. In a loop they soon
    grow to millions of digits and stall query planning. Parquet files report their actual size.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame with the metrics collected while writing it.

    Spark can only estimate the size of an intermediate result, so every broadcast hint in the
    library is conditional on these measured sizes.
    """

    rows: DataFrame
    count: int
    column_bytes: Mapping[str, int]
    measures: Mapping[str, Any]

    def is_small(self, *columns: str) -> bool:
        """Return whether ``columns`` (all columns by default) fit within the broadcast limit."""
        size_bytes = sum(
            self.column_bytes[name] for name in columns or self.column_bytes
        )
        return size_bytes <= BROADCAST_LIMIT_BYTES

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it fits within the broadcast limit."""
        return broadcast(self.rows) if self.is_small() else self.rows

    def thin(self, df: DataFrame, *key: str) -> DataFrame:
        """Prefilter a large ``df`` with a broadcast semi-join against this snapshot on ``key``.

        If the join keys are too large to broadcast, return ``df`` unfiltered to avoid a shuffle.
        """
        if not self.is_small(*key):
            return df
        return df.join(broadcast(self.rows.select(*key)), list(key), "left_semi")


def create_snapshot(
    rows: DataFrame, as_table: bool = False, **measures: Column
) -> Snapshot:
    """Materialize a flat DataFrame, collecting its row count, size and ``measures`` in one pass."""
    size_exprs = [
        (
            f"16 * count(*) + coalesce(sum(octet_length(`{name}`)), 0)"
            if dtype == "string"
            else "16 * count(*)"
        )
        for name, dtype in rows.dtypes
    ]
    observation = Observation()
    totals = expr(f"array(count(*), {', '.join(size_exprs)}) AS totals")
    aliased_measures = (measure.alias(name) for name, measure in measures.items())
    observed_df = rows.observe(observation, totals, *aliased_measures)
    materialized_df = (
        materialize_as_table(observed_df) if as_table else materialize(observed_df)
    )
    metrics = dict(observation.get)
    row_count, *column_bytes = metrics.pop("totals")
    return Snapshot(
        materialized_df, row_count, dict(zip(rows.columns, column_bytes)), metrics
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so none waits on another's straggler tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
