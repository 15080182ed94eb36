"""Unit conversions and ratios used by the charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, format_string, lit, try_divide, when

MILLISECONDS_PER_HOUR = 3_600_000


def hours(milliseconds: Column) -> Column:
    """Convert milliseconds to ``hours``. Sum first so rounding does not depend on partitioning."""
    return (milliseconds.cast("double") / MILLISECONDS_PER_HOUR).alias("hours")


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is 0."""
    return try_divide(part.cast("double") * 100, total.cast("double"))


def metalness(metal_plays: Column, plays: Column) -> Column:
    """Return the genre's percentage of all plays, or null (not 0) if the genre has no plays."""
    return when(metal_plays > 0, percent(metal_plays, plays)).alias("metalness")


def format_duration(milliseconds: Column) -> Column:
    """Format a duration as ``m:ss``, rounded down. Missing or negative durations return null."""
    seconds = call_function("div", milliseconds, lit(1000))
    minutes = call_function("div", seconds, lit(60))
    return when(milliseconds >= 0, format_string("%d:%02d", minutes, seconds % 60))
