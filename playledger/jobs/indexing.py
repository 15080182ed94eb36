"""Jobs that ingest log lines and index them into searchable tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from playledger import schemas
from playledger.operators.ranking import with_row_number
from playledger.session import cached, run_concurrently
from playledger.sources import logs
from playledger.sources.logs import DEFAULT_FEED, DEFAULT_MAX_DAYS
from playledger.sources.store import read_parquet
from playledger.sources.table import MonthlyTable

_DATED_LINES_SCHEMA = schemas.extend_schema(
    schemas.TABLES["log_lines"], event_time=schemas.LONG
)


def receive_log(
    spark: SparkSession,
    text: str,
    log: str,
    user_id: int | None = None,
    feed: str = DEFAULT_FEED,
    index: str | None = None,
    first_id: int = 1,
    as_of: datetime | None = None,
) -> None:
    """Ingest the log files at ``text`` into a new table of raw lines at ``log``.

    The input is either an export from this library or the raw lines of one ``user_id``. Line ids
    start at ``first_id``, which must be greater than all ids already loaded into the same index.
    """
    lines = with_row_number(logs.read_log(spark, text, user_id), "line_id", first_id)
    received_at = as_of or datetime.now(timezone.utc)
    metadata = {"received_at": received_at, "index_name": index, "source_type": feed}
    lines = lines.withColumns({name: lit(value) for name, value in metadata.items()})
    schemas.conform_to_schema(lines, schemas.TABLES["log_lines"]).write.parquet(log)


def index_play_log(
    spark: SparkSession,
    log: str,
    output: str,
    feed: str = DEFAULT_FEED,
    index: str | None = None,
    max_days: int = DEFAULT_MAX_DAYS,
) -> DataFrame:
    """Parse a feed's play-log lines, append them to ``play_events``, and return that table."""
    lines = logs.filter_by_feed(read_parquet(spark, log, "log_lines"), feed, index)
    return _index(lines, logs.PLAY_LOG, max_days, output)


def index_enriched_log(
    spark: SparkSession,
    log: str,
    output: str,
    feed: str = DEFAULT_FEED,
    index: str | None = None,
    max_days: int = DEFAULT_MAX_DAYS,
) -> DataFrame:
    """Parse a feed's enriched lines, append them to ``enriched_events``, and return that table."""
    lines = logs.filter_by_feed(read_parquet(spark, log, "log_lines"), feed, index)
    return _index(lines, logs.ENRICHED_LOG, max_days, output)


def accept_lines(
    spark: SparkSession, log: str, output: str, max_days: int = DEFAULT_MAX_DAYS
) -> DataFrame:
    """Assign event times to lines from all feeds, store accepted lines and quarantine the rest.

    Returns every line with its ``event_time`` and ``verdict``.
    """
    timestamped = logs.with_event_time(read_parquet(spark, log, "log_lines"), max_days)
    accepted = timestamped.filter("verdict = 'accepted'").drop("verdict")
    lines_with_reason = timestamped.withColumn(
        "reason", expr("nullif(verdict, 'accepted')")
    )
    run_concurrently(
        spark,
        lambda: _log_lines_table(spark, output).append_unseen(accepted, ["line_id"]),
        lambda: logs.quarantine_lines(lines_with_reason, output),
    )
    return timestamped


def search_lines(
    spark: SparkSession,
    output: str,
    feed: str | None = None,
    index: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Read accepted lines under ``output``, filtered by feed, index and half-open time range."""
    return logs.filter_by_feed(
        _log_lines_table(spark, output).read_range(start, end), feed, index
    )


def event_table(
    spark: SparkSession, output: str, log_format: logs.LogFormat
) -> MonthlyTable:
    """Return the event table for ``log_format``, partitioned by month and sorted by index."""
    name = "play_events" if log_format == logs.PLAY_LOG else "enriched_events"
    sort_cols = ("index_name", "user_id", "time_utc")
    return MonthlyTable(
        spark, f"{output}/{name}", log_format.event_schema, sort_by=sort_cols
    )


def _index(
    lines: DataFrame, log_format: logs.LogFormat, max_days: int, output: str
) -> DataFrame:
    table = event_table(lines.sparkSession, output, log_format)
    with cached(logs.parse_log(lines, log_format, max_days)) as parsed:
        logs.quarantine_lines(parsed, output)
        table.append_unseen(logs.get_accepted_events(parsed), ["line_id"])
    return table.read()


def _log_lines_table(spark: SparkSession, output: str) -> MonthlyTable:
    # Index and feed names are sender-supplied, so they are unsafe as partition directory names.
    # Sorting by them lets Parquet min/max statistics skip other feeds within a month.
    sort_cols = ("index_name", "source_type", "event_time")
    return MonthlyTable(
        spark, f"{output}/lines", _DATED_LINES_SCHEMA, "event_time", sort_cols
    )
