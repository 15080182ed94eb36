"""Quarantine tables that store rejected records with a reason, so bad input does not fail a job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playledger.schemas import QUARANTINE, conform_to_schema, create_empty_df
from playledger.sources.folders import Folder
from playledger.sources.table import Table


def quarantine_rejects(location: str, feed: str, rejected_df: DataFrame) -> None:
    """Append a feed's rejected records to the quarantine under ``location``, skipping duplicates.

    Each feed has its own table, so jobs on different feeds can run concurrently. The directory is
    hidden so that readers of an export do not pick it up as data.
    """
    quarantine_df = conform_to_schema(
        rejected_df.withColumn("feed", lit(feed)), QUARANTINE
    ).distinct()
    _get_quarantine_table(rejected_df.sparkSession, location, feed).append_unseen(
        quarantine_df, ["document_id", "reason"]
    )


def read_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Read the quarantined records of all feeds under ``location``."""
    feeds = Folder(spark, f"{location}/_quarantine").names()
    feed_dfs = (_get_quarantine_table(spark, location, feed).read() for feed in feeds)
    return reduce(DataFrame.union, feed_dfs, create_empty_df(spark, QUARANTINE))


def _get_quarantine_table(spark: SparkSession, location: str, feed: str) -> Table:
    return Table(spark, f"{location}/_quarantine/{feed}", QUARANTINE)
