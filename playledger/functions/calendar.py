"""UTC date helpers for epoch seconds.

Dates are computed as offsets from the epoch rather than by truncating timestamps, so results do
not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, expr, trunc

SECONDS_PER_DAY = 86_400

# Supported range in epoch seconds: the four-digit years, 1000 to 9999.
FIRST_SECOND = -30_610_224_000
LAST_SECOND = 253_402_300_799

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_to_date(epoch_col: str = "time_utc") -> Column:
    """Convert the epoch seconds in ``epoch_col`` to a UTC date."""
    return expr(
        f"date_from_unix_date(CAST(floor({epoch_col} / {SECONDS_PER_DAY}) AS INT))"
    )


def epoch_to_month(epoch_col: str = "time_utc") -> Column:
    """Return the first day of the UTC month, aliased as ``month``."""
    return trunc(epoch_to_date(epoch_col), "month").alias("month")


def epoch_to_year(epoch_col: str = "time_utc") -> Column:
    """Return the UTC year, aliased as ``yr``."""
    return F.year(epoch_to_date(epoch_col)).alias("yr")


def format_month(month: Column | str = "month") -> Column:
    """Format a date as ``yyyy-MM``, aliased as ``month``."""
    return date_format(month, "yyyy-MM").alias("month")


def format_utc_timestamp(epoch_col: str = "time_utc") -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return expr(
        f"CAST(timestampadd(SECOND, {epoch_col}, TIMESTAMP_NTZ '1970-01-01') AS STRING)"
    )


def date_to_epoch(year: int, month: int = 1, day: int = 1) -> int:
    """Return the start of a UTC day in epoch seconds, as a Python int for use in parameters."""
    return int(datetime(year, month, day, tzinfo=timezone.utc).timestamp())


def epoch_to_month_string(epoch_seconds: int) -> str:
    """Format a Python int of epoch seconds as ``yyyy-MM``."""
    return (_EPOCH + timedelta(seconds=epoch_seconds)).date().isoformat()[:7]
