"""Cleaning, deduplicating and filtering plays.

The stored history has no primary key. Overlapping loads produce duplicates, "now playing" rows
have no timestamp, and a missing mbid may be null or empty.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, expr, isnull

from playledger.functions.calendar import FIRST_SECOND, LAST_SECOND, date_to_epoch
from playledger.functions.text import blank_to_null, equals_ignoring_case
from playledger.schemas import PLAYS, without

# Composite key that identifies a play, see :func:`with_fingerprint`.
PLAY_KEY = ["user_id", "time_utc", "fingerprint"]

PLAY_TEXT_COLUMNS = without(PLAYS, "user_id", "time_utc").names

_MBID_COLUMNS = ("artist_mbid", "track_mbid", "album_mbid")

# Skew detection: the number of hash buckets, and the number of rows by which a bucket must exceed
# twice the average size to be considered skewed.
_LOTS, _FLOOD_ROWS = 4096, 1 << 16


def nullify_empty_mbids(plays: DataFrame) -> DataFrame:
    """Convert empty mbids to null, so that missing ids never match in a join."""
    return plays.withColumns(
        {column: blank_to_null(column) for column in _MBID_COLUMNS}
    )


def filter_valid_timestamps(plays: DataFrame) -> DataFrame:
    """Keep the rows that count in reports: those with a timestamp in the supported date range.

    A timestamp beyond the year 9999, such as one in milliseconds, is treated as missing. Such rows
    are still stored and passed downstream, but cannot be assigned to a month.
    """
    return plays.filter(f"time_utc >= {FIRST_SECOND} AND time_utc <= {LAST_SECOND}")


def filter_by_listeners(plays: DataFrame, user_ids: Sequence[int] | None) -> DataFrame:
    """Keep the plays of the given listeners, or all plays if ``user_ids`` is ``None``."""
    return (
        plays if user_ids is None else plays.filter(col("user_id").isin(list(user_ids)))
    )


def dedupe_plays(plays: DataFrame) -> DataFrame:
    """Deduplicate on all columns after converting empty mbids to null."""
    return nullify_empty_mbids(plays).distinct()


def deduplicate_if_skewed(plays: DataFrame) -> DataFrame:
    """Return the timestamped plays, deduplicated only if ``(user_id, time_utc)`` is skewed.

    A shuffle by listener and time sends all duplicates of a play to one task. Deduplicating first
    costs an extra shuffle, which only pays off if the duplicates would overload that task.
    """
    timestamped = plays.filter("time_utc IS NOT NULL")
    bucket_sizes = timestamped.groupBy(
        expr(f"pmod(xxhash64(user_id, time_utc), {_LOTS})")
    ).count()
    (excess_rows,) = bucket_sizes.agg(
        F.max("count") - 2 * F.sum("count") / _LOTS
    ).first()
    return (
        dedupe_plays(timestamped) if (excess_rows or 0) > _FLOOD_ROWS else timestamped
    )


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash of ``columns`` that also reflects which of them are null."""
    hash_args = ", ".join(f"`{column}`, `{column}` IS NULL" for column in columns)
    return expr(f"xxhash64({hash_args}) AS fingerprint")


def with_fingerprint(plays: DataFrame) -> DataFrame:
    """Return timestamped plays with normalized mbids and a ``fingerprint`` of the six text columns.

    Comparing plays shuffles the whole history, and ``PLAY_KEY`` is about a sixth as wide as a full
    row. The fingerprint only has to distinguish one listener's plays within one second, where the
    collision probability per pair is 2**-64. Stored rows are only ever removed by
    :func:`dedupe_plays`, which compares the full text.
    """
    return nullify_empty_mbids(plays.filter("time_utc IS NOT NULL")).select(
        "*", fingerprint(*PLAY_TEXT_COLUMNS)
    )


def deduplicate_plays(plays: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate valid plays for reports, returning ``user_id``, ``time_utc`` and ``columns``."""
    fingerprinted = with_fingerprint(filter_valid_timestamps(plays))
    return fingerprinted.select(*PLAY_KEY, *columns).distinct().drop("fingerprint")


def select_play_keys(plays: DataFrame) -> DataFrame:
    """Select the ``PLAY_KEY`` of each timestamped play, keeping duplicates."""
    return with_fingerprint(plays).select(*PLAY_KEY)


def find_new_plays(
    plays: DataFrame, stored_plays: DataFrame, extra_keys: DataFrame | None = None
) -> DataFrame:
    """Return the timestamped ``plays`` not in ``stored_plays``, range-partitioned by time.

    Plays are matched to stored keys by a window over those partitions rather than by a join, so
    the result can be deduplicated and written by month without reshuffling the text columns.
    ``extra_keys`` is the :func:`select_play_keys` output for any additional stored rows.
    """
    keys = (
        select_play_keys(stored_plays)
        if extra_keys is None
        else select_play_keys(stored_plays).unionByName(extra_keys)
    )
    existing_keys = keys.distinct().withColumnRenamed("fingerprint", "known")
    combined = plays.filter("time_utc IS NOT NULL").unionByName(
        existing_keys, allowMissingColumns=True
    )
    partitioned = with_fingerprint(combined.repartitionByRange("time_utc", "user_id"))
    play_window = Window.partitionBy(
        "user_id", "time_utc", coalesce("known", "fingerprint")
    )
    flagged = partitioned.withColumn("is_new", count("known").over(play_window) == 0)
    return flagged.filter("is_new").select(*plays.columns)


def take_distinct_plays(plays: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` arbitrary distinct plays with valid timestamps.

    ``take`` scans only as many files as it needs, so fetching unseen rows in batches of ``limit``
    until there are enough avoids a shuffle.
    """
    keyed = with_fingerprint(filter_valid_timestamps(plays)).withColumn(
        "key", concat_ws(" ", *PLAY_KEY)
    )
    rows_by_key: dict[str, dict] = {}
    while len(rows_by_key) < limit and (
        batch := keyed.filter(~keyed.key.isin(list(rows_by_key))).take(limit)
    ):
        rows_by_key |= {row.key: row.asDict() for row in batch}
    arrow_table = pa.Table.from_pylist(
        list(rows_by_key.values())[:limit], plays.limit(0).toArrow().schema
    )
    return plays.sparkSession.createDataFrame(arrow_table)


def filter_time_range(
    df: DataFrame, start: int | None, end: int | None, column: str = "time_utc"
) -> DataFrame:
    """Keep the rows with ``column`` in ``[start, end)``. ``None`` leaves that side unbounded."""
    if start is not None:
        df = df.filter(col(column) >= start)
    return df if end is None else df.filter(col(column) < end)


def year_range(year: int) -> tuple[int, int]:
    """Return the half-open range of epoch seconds covering a UTC calendar year."""
    return date_to_epoch(year), date_to_epoch(year + 1)


def filter_by_artist(plays: DataFrame, artist: str) -> DataFrame:
    """Keep the plays whose full artist name equals ``artist``, ignoring case."""
    return plays.filter(equals_ignoring_case("artist_name", artist))


def rewind_plays(plays: DataFrame, cutoff: int) -> DataFrame:
    """Drop the rows at or after ``cutoff``. Rows with a null timestamp are kept."""
    return plays.filter((col("time_utc") < cutoff) | isnull("time_utc"))


def get_high_water_marks(plays: DataFrame) -> DataFrame:
    """Return each listener's latest timestamp (``mark``) and next poll start (``resume_from``)."""
    high_water_marks = plays.groupBy("user_id").agg(F.max("time_utc").alias("mark"))
    return high_water_marks.withColumn("resume_from", expr("coalesce(mark, 0)"))
