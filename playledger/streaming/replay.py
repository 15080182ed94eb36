"""Replay existing data through a streaming job, for testing or backfills."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playledger.session import new_scratch_path
from playledger.sources.folders import Folder
from playledger.streaming.runtime import StreamOptions

_BYTES_PER_BUCKET = 1 << 30


def replay(
    df: DataFrame, job: Callable[..., StreamingQuery], *locations: str, batches: int = 3
) -> None:
    """Feed ``df``, unchanged, to a streaming ``job`` in approximately ``batches`` micro-batches.

    ``locations`` are the job's positional arguments between its input path and its options.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark)
    input_path = f"{scratch_path}/arrivals"
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
        input_path
    )
    input_folder = Folder(spark, input_path)
    options = StreamOptions(
        checkpoint=f"{scratch_path}/checkpoint",
        files_per_batch=math.ceil(len(input_folder.names()) / batches),
        buckets=1 + input_folder.size_bytes() // _BYTES_PER_BUCKET,
    )
    query = job(spark, input_path, *locations, options)
    try:
        query.awaitTermination()
    finally:
        query.stop()
