"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
import re
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from playledger import schemas

INPUT_TABLES = (
    "plays",
    "artists",
    "artist_tags",
    "similar_artists",
    "tracks",
    *schemas.RAW_TABLES,
)

RECEIVED_AT = datetime(2015, 3, 1, tzinfo=timezone.utc)

_AUTO_INCREMENT_COLUMNS = ("id", "page_id", "response_id", "line_id")
_COLUMN_DEFAULTS = {
    "user_id": 1,
    "page_no": 1,
    "fetched_at": RECEIVED_AT,
    "received_at": RECEIVED_AT,
    "source_type": "listens",
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts. IDs auto-increment; columns with no default are null."""
    rows_with_defaults = [
        {
            **_COLUMN_DEFAULTS,
            **dict.fromkeys(_AUTO_INCREMENT_COLUMNS, row_number),
            **row,
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(schemas.TABLES[table_name])
    )


def make_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_table(data_dir, table_name, rows):
    """Write ``<table_name>.parquet`` to ``data_dir`` and return its path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    path = f"{data_dir}/{table_name}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), path)
    return path


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir``. Unspecified tables are written empty."""
    for table_name in INPUT_TABLES:
        write_table(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def play(time, artist=None, track=None, **others):
    return {"time_utc": time, "artist_name": artist, "track_name": track, **others}


def page(*entries, user_id=1):
    """Build a raw page row with one JSON entry per ``(time, artist)`` pair."""
    body = [
        {"date": {"uts": str(time)}, "artist": {"content": artist}, "album": {}}
        for time, artist in entries
    ]
    return {"user_id": user_id, "body": json.dumps(body)}


def collect_sorted(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    """Sort rows as tuples, nulls first. Floats are ignored so rounding cannot affect the order."""

    def sort_key(row):
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [
            (is_not_null, type(value).__name__, value)
            for is_not_null, value in non_floats
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert all(map(_values_match, got, wanted)), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table_name in INPUT_TABLES:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection


def query_duckdb(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles_with_column(column, plans):
    """Count the shuffles in the formatted ``plans`` whose input includes ``column``."""
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", "\n".join(plans)))


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
