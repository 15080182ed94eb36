"""Explicit schemas for all tables. Schema inference is never used.

An *mbid* is the string ID of an artist, track or album. ``time_utc`` is in epoch seconds and
``duration`` in milliseconds. A higher ``id`` or ``response_id`` indicates a newer row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema from the given columns, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return ``schema`` with the given columns appended."""
    return StructType([*schema, *columns(**types)])


def without(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` with the named columns dropped."""
    return StructType([field for field in schema if field.name not in names])


PLAYS = columns(
    user_id=LONG,
    time_utc=LONG,
    artist_mbid=STRING,
    artist_name=STRING,
    track_mbid=STRING,
    track_name=STRING,
    album_mbid=STRING,
    album_name=STRING,
)
ARTISTS = columns(
    id=LONG,
    artist_mbid=STRING,
    artist_name=STRING,
    listeners=LONG,
    playcount=LONG,
    placeformed=STRING,
    yearformed=INT,
    yearfrom=INT,
    yearto=INT,
    image=STRING,
    created_date=TIMESTAMP,
    is_metal=BOOLEAN,
)
ARTIST_TAGS = columns(
    id=LONG,
    artist_mbid=STRING,
    artist_name=STRING,
    tag=STRING,
    score=INT,
    created_date=TIMESTAMP,
)
SIMILAR_ARTISTS = columns(
    id=LONG,
    artist_mbid=STRING,
    artist_name=STRING,
    similar_artist_name=STRING,
    created_date=TIMESTAMP,
)
TRACKS = columns(
    id=LONG,
    track_mbid=STRING,
    track_name=STRING,
    artist_name=STRING,
    duration=LONG,
    listeners=LONG,
    playcount=LONG,
    created_date=TIMESTAMP,
)
SIMILAR_TAGS = columns(id=LONG, tag_a=STRING, tag_b=STRING, created_date=TIMESTAMP)
GENRE_TAGS = columns(
    id=LONG, tag=STRING, source=INT, active=BOOLEAN, created_date=TIMESTAMP
)
ARTIST_TOP_TRACKS = columns(
    id=LONG,
    artist_mbid=STRING,
    artist_name=STRING,
    track_name=STRING,
    rank=INT,
    playcount=LONG,
    created_date=TIMESTAMP,
)

# Base tables in a store.
STORED_TABLES = {
    "plays": PLAYS,
    "artists": ARTISTS,
    "artist_tags": ARTIST_TAGS,
    "similar_artists": SIMILAR_ARTISTS,
    "tracks": TRACKS,
    "similar_tags": SIMILAR_TAGS,
    "genre_tags": GENRE_TAGS,
    "artist_top_tracks": ARTIST_TOP_TRACKS,
}

# Tables that jobs derive from the base tables and write to the store.
DERIVED_TABLES = {
    "albums": columns(
        album_mbid=STRING,
        album_name=STRING,
        artist_name=STRING,
        tracks=LONG,
        duration=LONG,
        listeners=LONG,
        playcount=LONG,
    ),
}

_RESPONSE_BASE = columns(response_id=LONG, fetched_at=TIMESTAMP)

# Raw external inputs: API responses, log lines and manual overrides.
RAW_TABLES = {
    "play_pages": columns(
        page_id=LONG, user_id=LONG, fetched_at=TIMESTAMP, page_no=INT, body=STRING
    ),
    "artist_responses": extend_schema(
        _RESPONSE_BASE, artist_mbid=STRING, artist_name=STRING, body=STRING
    ),
    "track_responses": extend_schema(
        _RESPONSE_BASE,
        track_mbid=STRING,
        artist_name=STRING,
        track_name=STRING,
        body=STRING,
    ),
    "tag_responses": extend_schema(_RESPONSE_BASE, tag=STRING, body=STRING),
    "top_track_responses": extend_schema(
        _RESPONSE_BASE, artist_mbid=STRING, artist_name=STRING, body=STRING
    ),
    "log_lines": columns(
        line_id=LONG,
        user_id=LONG,
        received_at=TIMESTAMP,
        index_name=STRING,
        source_type=STRING,
        line=STRING,
    ),
    "tag_overrides": columns(tag=STRING),
}

TABLES = {**STORED_TABLES, **DERIVED_TABLES, **RAW_TABLES}

# Rejected documents, stored with the rejection reason so they can be refetched.
QUARANTINE = columns(
    feed=STRING, document_id=LONG, reason=STRING, bad_entries=LONG, body=STRING
)

_REQUIRED_COLUMNS = {"id", "user_id"}
_INTEGER_TYPES = [ByteType(), ShortType(), INT, LONG]


class SchemaError(ValueError):
    """Raised when a DataFrame is incompatible with the target table's schema."""


def conform_to_schema(
    df: DataFrame, schema: StructType, as_of: datetime | None = None
) -> DataFrame:
    """Project and cast ``df`` to match ``schema`` exactly, or raise :class:`SchemaError`.

    Unknown columns, missing key columns and lossy casts are rejected. Other missing columns get
    defaults: false for ``is_metal``, true for ``active``, ``as_of`` (or the current time) for
    ``created_date``, and null otherwise. Existing nulls are preserved.
    """
    input_types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"unknown column {name}" for name in input_types if name not in schema.names
    ]
    for field in schema:
        if field.name not in input_types:
            if field.name in _REQUIRED_COLUMNS:
                errors.append(f"missing column {field.name}")
        elif not _is_compatible_type(input_types[field.name], field.dataType):
            actual = input_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError("; ".join(errors))

    now = as_of or datetime.now(timezone.utc)
    defaults = {
        "is_metal": "false",
        "active": "true",
        "created_date": f"'{now.isoformat()}'",
    }
    fill_values = {
        name: defaults.get(name, "NULL")
        for name in schema.names
        if name not in input_types
    }
    return df.selectExpr(
        *(
            _cast_to_field(fill_values.get(field.name, f"`{field.name}`"), field)
            for field in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .selectExpr(*(_cast_to_field("NULL", field) for field in schema))
        .limit(0)
    )


def _cast_to_field(expr: str, field: StructField) -> str:
    return f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if actual in _INTEGER_TYPES and expected in _INTEGER_TYPES:
        return _INTEGER_TYPES.index(actual) <= _INTEGER_TYPES.index(expected)
    return actual == NullType() or actual.simpleString() == expected.simpleString()
