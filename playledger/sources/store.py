"""The play history and metadata store, plus readers for directories of tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playledger import schemas
from playledger.operators.plays import (
    deduplicate_plays,
    filter_time_range,
    filter_valid_timestamps,
)
from playledger.session import new_scratch_path
from playledger.sources.folders import Folder
from playledger.sources.table import (
    NO_MONTH,
    MonthlyTable,
    Table,
    month_range_filter,
    value_filter,
)


class Store:
    """The tables under one location. ``as_of`` is the timestamp this run writes to new rows."""

    def __init__(
        self, spark: SparkSession, location: str, as_of: datetime | None = None
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.as_of = as_of or datetime.now(timezone.utc)

    def having(self, name: str) -> Store:
        """Return this store, or raise if table ``name`` is missing.

        This prevents a mistyped location from being treated as an empty store.
        """
        if not _is_store_table(self.spark, self.location, name):
            raise FileNotFoundError(
                f"{self.location} is not a store with a table {name}."
            )
        return self

    @property
    def history(self) -> MonthlyTable:
        """The ``plays`` table, partitioned by month and sorted by user and time.

        Rows written as ``distinct`` must also have normalized IDs.
        """
        return MonthlyTable(self.spark, f"{self.location}/plays", schemas.PLAYS)

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return a declared table, or a job-specific table if ``schema`` is given."""
        if name == "plays":
            return self.history
        schema = schema or schemas.TABLES[name]
        return Table(self.spark, f"{self.location}/{name}", schema, as_of=self.as_of)


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at ``path`` with the declared schema of table ``name``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a directory of plain Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table ``name`` from a store, or from ``NAME.parquet`` in a plain directory."""
    if _is_store_table(spark, location, name):
        return Store(spark, location).table(name).read()
    return read_parquet(spark, table_path(location, name), name)


def scan_plays(
    spark: SparkSession, location: str, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Read the stored plays, pushing an optional half-open time range down to the file scan."""
    if _is_store_table(spark, location, "plays"):
        return Store(spark, location).history.read_range(start, end)
    return filter_time_range(
        read_parquet(spark, table_path(location, "plays"), "plays"), start, end
    )


def scan_latest_plays(spark: SparkSession, location: str, count: int) -> DataFrame:
    """Read a superset of the latest ``count`` plays, scanning a store's newest months first."""
    if _is_store_table(spark, location, "plays"):
        history = Store(spark, location).history
        partitions = history.partitions() - {NO_MONTH}
        months = [] if None in partitions else sorted(partitions, reverse=True)
        for exponent in range(len(months).bit_length()):
            recent_df = history.read(value_filter(months[: 1 << exponent]))
            if recent_df.count() >= count:
                return recent_df
    return scan_plays(spark, location)


def scan_distinct_plays(
    spark: SparkSession,
    location: str,
    columns: Sequence[str] = (),
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Read deduplicated plays with valid timestamps as ``user_id``, ``time_utc`` and ``columns``.

    A store tracks which months are already deduplicated. Those are read without a shuffle and
    pruned to the requested columns.
    """
    if not _is_store_table(spark, location, "plays"):
        return deduplicate_plays(scan_plays(spark, location, start, end), *columns)
    unchecked_df, distinct_df = Store(spark, location).history.read_apart(
        month_range_filter(start, end)
    )
    deduplicated_df = deduplicate_plays(unchecked_df, *columns)
    return filter_time_range(
        deduplicated_df.union(
            filter_valid_timestamps(distinct_df).select(*deduplicated_df.columns)
        ),
        start,
        end,
    )


def create_shallow_clone(spark: SparkSession, source: str, *table_names: str) -> str:
    """Shallow-clone the given tables of ``source`` into a new store and return its location.

    Data files are referenced rather than copied, and ``source`` is never modified, so any job can
    be dry-run against real data.
    """
    clone = Store(spark, new_scratch_path(spark))
    for name in table_names:
        if _is_store_table(spark, source, name):
            paths = Store(spark, source).table(name).versions.current_paths()
        else:
            paths = [table_path(source, name)]
        clone.table(name).attach(*paths)
    return clone.location


def _is_store_table(spark: SparkSession, location: str, name: str) -> bool:
    return name not in schemas.RAW_TABLES and Folder(spark, f"{location}/{name}").has(
        "_versions"
    )
