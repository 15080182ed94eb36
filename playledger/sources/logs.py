"""Format, parse, timestamp, read and write the two ``key=value`` log formats.

Each format is declared once, and both its writer and its parser derive from that declaration.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, expr, isnull, split, when
from pyspark.sql.types import DataType, StructType

from playledger import schemas
from playledger.functions.calendar import SECONDS_PER_DAY, format_utc_timestamp
from playledger.functions.text import escape, parse_boolean, unescape
from playledger.operators.plays import PLAY_KEY, fingerprint
from playledger.sources.exported import ExportFolder
from playledger.sources.parsing import ensure_parallelism, with_columns_evaluated_once
from playledger.sources.quarantine import quarantine_rejects
from playledger.sources.versions import Step

DEFAULT_FEED = "listens"

# Plays are often backfilled years later, so only reject timestamps old enough to mean a clock reset.
DEFAULT_MAX_DAYS = 9999


@dataclass(frozen=True)
class FieldType:
    """A log field's regex, with a single capture group, and the Spark type it is parsed as."""

    pattern: str
    type: DataType


EPOCH = FieldType(r"([0-9]{1,10})", schemas.LONG)
NUMBER = FieldType(r"([0-9]{0,18})", schemas.LONG)
TOKEN = FieldType(r"([^ ]*+)", schemas.STRING)
FLAG = FieldType(r"([^ ]*+)", schemas.BOOLEAN)
# Possessive quantifiers match text of any length without backtracking or recursion.
QUOTED = FieldType(r'"((?:[^"\\\n\r]++|\\[\\"nr])*+)"', schemas.STRING)

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


@dataclass(frozen=True)
class LogFormat:
    """The ordered fields of a log line, prefixed by a UTC date if ``dated``, else ``time_utc``."""

    dated: bool
    fields: dict[str, FieldType]

    @property
    def values(self) -> dict[str, FieldType]:
        """All fields parsed from a line, in order."""
        return self.fields if self.dated else {"time_utc": EPOCH, **self.fields}

    @property
    def event_schema(self) -> StructType:
        types = {name: field_type.type for name, field_type in self.values.items()}
        metadata = {
            "index_name": schemas.STRING,
            "line_id": schemas.LONG,
            "user_id": schemas.LONG,
        }
        return schemas.columns(**metadata, **types)

    @property
    def pattern(self) -> str:
        prefix = (
            f"{_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
            if self.dated
            else EPOCH.pattern
        )
        pairs = (
            f"{name}={field_type.pattern}" for name, field_type in self.fields.items()
        )
        return rf"\A{prefix} {' '.join(pairs)}\z"

    def line(self) -> Column:
        """Format a row as a ``line`` column. Nulls are written as empty strings."""
        parts = []
        for name, field_type in self.fields.items():
            quote = '"' if field_type == QUOTED else ""
            value_expr = (
                escape(name)
                if field_type.type == schemas.STRING
                else f"CAST({name} AS STRING)"
            )
            parts += [f"' {name}={quote}'", value_expr, f"'{quote}'"]
        prefix = (
            format_utc_timestamp() if self.dated else col("time_utc").cast("string")
        )
        return concat(prefix, expr(f"concat_ws('', {', '.join(parts)})")).alias("line")


PLAY_LOG = LogFormat(
    dated=True,
    fields={
        "time_utc": EPOCH,
        "artist_mbid": TOKEN,
        "artist_name": QUOTED,
        "track_mbid": TOKEN,
        "track_name": QUOTED,
        "album_mbid": TOKEN,
        "album_name": QUOTED,
        "duration": NUMBER,
    },
)
ENRICHED_LOG = LogFormat(
    dated=False,
    fields={
        "artist_name": QUOTED,
        "album_name": QUOTED,
        "tags": QUOTED,
        "duration": NUMBER,
        "listeners": NUMBER,
        "track_name": QUOTED,
        "is_metal": FLAG,
    },
)


def filter_by_feed(
    lines: DataFrame, feed: str | None, index: str | None = None
) -> DataFrame:
    """Filter lines by feed and index. ``None`` disables the corresponding filter."""
    if feed is not None:
        lines = lines.filter(col("source_type") == feed)
    return lines if index is None else lines.filter(col("index_name") == index)


def parse_log(
    lines: DataFrame, log_format: LogFormat, max_days: int = DEFAULT_MAX_DAYS
) -> DataFrame:
    """Parse raw lines into ``log_format`` events, dropping lines that match the other format.

    ``reason`` is null for a valid event, ``malformed`` for a line that matches neither format and
    ``too_old`` for one dated more than ``max_days`` before ``received_at``. Only rejected rows
    keep their ``line``. Empty values are parsed as null.
    """
    other_format = ENRICHED_LOG if log_format == PLAY_LOG else PLAY_LOG
    parsed_df = _with_parsed_fields(ensure_parallelism(lines), log_format).filter(
        expr("time_utc IS NOT NULL OR line IS NULL")
        | ~col("line").rlike(other_format.pattern)
    )
    reason = when(isnull("time_utc"), "malformed").when(
        _is_too_old("time_utc", max_days), "too_old"
    )
    event_columns = [
        name for name in log_format.event_schema.names if name in parsed_df.columns
    ]
    return parsed_df.withColumn("reason", reason).selectExpr(
        *event_columns, "reason", "IF(reason IS NULL, NULL, line) AS line"
    )


def get_accepted_events(parsed_df: DataFrame) -> DataFrame:
    """Return the rows of a parsed log that have no rejection reason."""
    return parsed_df.filter("reason IS NULL").drop("reason", "line")


def parse_distinct_events(
    lines: DataFrame, log_format: LogFormat, *columns: str
) -> DataFrame:
    """Parse and deduplicate events, returning ``user_id``, ``time_utc`` and ``columns``."""
    accepted_df = get_accepted_events(parse_log(lines, log_format)).select(
        "*", fingerprint(*log_format.fields)
    )
    return accepted_df.select(*PLAY_KEY, *columns).distinct().drop("fingerprint")


def quarantine_lines(parsed_df: DataFrame, location: str) -> None:
    """Quarantine the lines that have a rejection ``reason``."""
    rejected_df = parsed_df.filter("reason IS NOT NULL").selectExpr(
        "line_id AS document_id", "reason", "line AS body"
    )
    quarantine_rejects(location, "log_lines", rejected_df)


def with_event_time(lines: DataFrame, max_days: int = DEFAULT_MAX_DAYS) -> DataFrame:
    """Add ``event_time``, from a leading UTC date or epoch, and a ``verdict`` to any feed's lines.

    ``verdict`` is ``undated``, ``too_old`` or ``accepted``. Age is measured against
    ``received_at``, so a rerun on another day gives the same result.
    """
    time_pattern = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    event_time = expr(rf"""IF(line RLIKE r'\A{_DATE_PATTERN} {time_pattern} ',
                unix_date(TRY_CAST(left(line, 10) AS DATE)) * {SECONDS_PER_DAY}L
                    + int(substr(line, 12, 2)) * 3600 + int(substr(line, 15, 2)) * 60
                    + int(substr(line, 18, 2)),
                TRY_CAST(regexp_extract(line, r'\A{EPOCH.pattern} ', 1) AS BIGINT))""")
    verdict = (
        when(isnull("event_time"), "undated")
        .when(_is_too_old("event_time", max_days), "too_old")
        .otherwise("accepted")
    )
    return lines.withColumn("event_time", event_time).withColumn("verdict", verdict)


def write_log(plays: DataFrame, log_format: LogFormat, location: str) -> None:
    """Overwrite the log at ``location`` with one line per row, preserving row order.

    Each line is prefixed with its user ID and a tab. Partitioning by user instead would produce
    millions of small files, and one huge file for the most active user.
    """
    ExportFolder(plays.sparkSession, location).replace(
        _format_lines(plays, log_format).write.text
    )


def append_log(
    plays: DataFrame, log_format: LogFormat, location: str, transaction: Step
) -> None:
    """Append to the log at ``location``, using the same line format as :func:`write_log`."""
    ExportFolder(plays.sparkSession, location).append(
        _format_lines(plays, log_format).write.text, transaction
    )


def read_log(
    spark: SparkSession, location: str, user_id: int | None = None
) -> DataFrame:
    """Read ``(user_id, line)`` rows from a log written by :func:`write_log`.

    If ``user_id`` is given, the files are assumed to hold only that user's lines, with no ID prefix.
    """
    raw_df = spark.read.text(ExportFolder(spark, location).path())
    if user_id is not None:
        return raw_df.selectExpr(f"{user_id:d}L AS user_id", "value AS line")
    return raw_df.select(split("value", "\t", 2).alias("pair")).selectExpr(
        "CAST(pair[0] AS BIGINT) AS user_id", "pair[1] AS line"
    )


def _format_lines(plays: DataFrame, log_format: LogFormat) -> DataFrame:
    return plays.select(concat_ws("\t", "user_id", log_format.line()))


def _with_parsed_fields(lines: DataFrame, log_format: LogFormat) -> DataFrame:
    """Add a typed column per ``log_format`` field. All are null if the line does not match.

    Extracting fields individually would run the regex once per field. Instead, a single
    ``regexp_replace`` rewrites the line as delimited values, which are then split. The delimiter
    is a line feed, except for token and flag fields: these come last and are delimited by spaces,
    the only character they cannot contain.
    """
    group_refs = {name: f"${index + 1}" for index, name in enumerate(log_format.values)}
    token_fields = [
        name
        for name, field_type in log_format.values.items()
        if field_type in (TOKEN, FLAG)
    ]
    other_fields = [name for name in log_format.values if name not in token_fields]
    replacement = "\n".join(
        [
            *(group_refs[name] for name in other_fields),
            " ".join(group_refs[name] for name in token_fields),
        ]
    )
    # Lines in any other format match the second alternative, which leaves all groups empty.
    delimited_expr = (
        rf"regexp_replace(line, r'{log_format.pattern}|\A(?s:.*)', '{replacement}')"
    )
    lines = with_columns_evaluated_once(
        lines, parts=rf"split({delimited_expr}, '\n', {len(other_fields) + 1})"
    )

    raw_exprs = {name: f"parts[{other_fields.index(name)}]" for name in other_fields}
    raw_exprs |= {
        name: f"split(parts[{len(other_fields)}], ' ')[{token_fields.index(name)}]"
        for name in token_fields
    }
    typed_exprs = (
        f"{_read(raw_exprs[name], field_type)} AS {name}"
        for name, field_type in log_format.values.items()
    )
    return lines.selectExpr("*", *typed_exprs)


def _read(raw_expr: str, field_type: FieldType) -> str:
    if field_type == FLAG:
        return parse_boolean(raw_expr)
    typed_expr = (
        unescape(raw_expr)
        if field_type == QUOTED
        else f"CAST({raw_expr} AS {field_type.type.simpleString()})"
    )
    return f"IF({raw_expr} = '', NULL, {typed_expr})"


def _is_too_old(epoch_column: str, max_days: int) -> Column:
    max_age_seconds = max_days * SECONDS_PER_DAY
    return expr(
        f"({epoch_column} + {max_age_seconds}) * 1000000 < unix_micros(received_at)"
    )
