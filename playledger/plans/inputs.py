"""Input loaders and default parameters for the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.operators.plays import filter_by_artist, year_range
from playledger.sources.responses import parse_feed
from playledger.sources.store import read_table, scan_distinct_plays

DEFAULT_ARTIST = "Quorvane"
DEFAULT_YEAR = 2014
DEFAULT_IMAGE_URL = "http://img.music.example/default.jpg"

# 2013-06-29 01:37:40 UTC, the default start time for the load, export and delete queries.
DEFAULT_TIME = 1372469860


def load_distinct_plays(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    artist: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Load distinct timestamped plays with ``columns``, optionally by ``artist`` or ``year``."""
    time_range = () if year is None else year_range(year)
    if artist is None:
        return scan_distinct_plays(spark, data_dir, columns, *time_range)
    plays = scan_distinct_plays(spark, data_dir, ("artist_name", *columns), *time_range)
    return filter_by_artist(plays, artist)


def load_parsed_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Load, parse and validate a landed feed."""
    return parse_feed(read_table(spark, data_dir, feed), feed)
