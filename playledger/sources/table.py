"""Versioned Parquet tables with atomic writes."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from playledger.functions.calendar import (
    FIRST_SECOND,
    LAST_SECOND,
    epoch_to_month_string,
    epoch_to_month,
    format_month,
)
from playledger.operators.plays import filter_time_range
from playledger.operators.ranking import get_first_per_group
from playledger.schemas import (
    BOOLEAN,
    LONG,
    conform_to_schema,
    extend_schema,
    create_empty_df,
)
from playledger.session import Snapshot, create_snapshot
from playledger.sources.folders import Folder
from playledger.sources.versions import Step, Version, Versions, is_own

Transform = Callable[[DataFrame], DataFrame]
PartitionFilter = Callable[[str], bool]

# Number of same-generation parts in a partition that triggers compaction.
MERGE_AT = 8

_PARTITION = "part"
_DISTINCT = "-distinct"
NO_MONTH = "none"


class Table:
    """A table with a fixed schema at ``location``, optionally partitioned by ``split_by``.

    ``as_of`` is the default ``created_date`` of written rows. Write options:

    - ``once``: a :class:`Step`. The write is skipped if it is already committed,
      which makes retries idempotent.
    - ``distinct``: the caller guarantees that no written row duplicates any other row in the table.
    - ``gathered`` (appends only): the input is already clustered so that each task holds rows of
      few table partitions, and the shuffle is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        split_by: Column | None = None,
        sort_by: Sequence[str] = (),
        as_of: datetime | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.versions = Versions(spark, location)
        self.split_by = split_by
        self._sort_by = sort_by
        self._as_of = as_of

    def includes(self, txn: Step | None) -> bool:
        """Return whether ``txn`` has already been committed."""
        return txn is not None and self.versions.current().includes(txn)

    def read(self, partitions: PartitionFilter | None = None) -> DataFrame:
        """Read the current version. Later writes to the table do not affect the result.

        Partitions rejected by the ``partitions`` filter are pruned before file listing. This is
        only an optimization: attached files are always read, so callers must still filter rows.
        """
        selected_parts, _ = _split_parts_by_filter(
            self.versions.current().parts, partitions
        )
        return self._scan(selected_parts)

    def attached(self) -> list[str]:
        """Return the paths of attached (external) files, which may hold rows of any partition."""
        return [part for part in self.versions.current().parts if not is_own(part)]

    def read_attached(self) -> DataFrame:
        """Read only the attached files."""
        return self._scan(self.attached())

    def read_own(self, partitions: PartitionFilter | None = None) -> DataFrame:
        """Like :meth:`read`, but exclude attached files."""
        selected_parts, _ = _split_parts_by_filter(
            self.versions.current().parts, partitions
        )
        return self._scan(list(filter(is_own, selected_parts)))

    def read_apart(
        self, partitions: PartitionFilter | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Like :meth:`read`, but return (partitions that may have duplicates, distinct ones)."""
        selected_parts, _ = _split_parts_by_filter(
            self.versions.current().parts, partitions
        )
        unchecked_parts, distinct_parts = _split_parts_by_filter(
            selected_parts, _non_distinct_partition_filter(selected_parts)
        )
        return self._scan(unchecked_parts), self._scan(distinct_parts)

    def read_appended(self, since: Version) -> DataFrame:
        """Read the rows appended after version ``since``. Raises if the table was rewritten."""
        parts = self.versions.current().parts
        if parts[: len(since.parts)] != since.parts:
            raise ValueError(f"The table was rewritten after version {since.number}.")
        return self._scan(parts[len(since.parts) :])

    def read_near(
        self, df: DataFrame, key: Sequence[str]
    ) -> tuple[Snapshot, DataFrame]:
        """Materialize ``df`` and read the stored rows in its partitions and ``key`` ranges.

        The min/max predicates are pushed down to the files, so a recent batch skips older data.
        """
        partition_aggs = (
            {} if self.split_by is None else {"partitions": collect_set(self.split_by)}
        )
        key_mins = struct(*map(F.min, key))
        key_maxes = struct(*map(F.max, key))
        batch = create_snapshot(df, lows=key_mins, highs=key_maxes, **partition_aggs)
        stored_df = self.read(value_filter(batch.measures.get("partitions", ())))
        for name, low, high in zip(
            key, batch.measures["lows"], batch.measures["highs"]
        ):
            stored_df = stored_df.filter(
                col(name).between(lit(low), lit(high)) | isnull(name)
            )
        return batch, stored_df

    def unseen(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` is not in the table (null-safe anti join)."""
        batch, stored_df = self.read_near(df.withColumn("key", xxhash64(*key)), key)
        existing_keys = batch.thin(
            stored_df.select(*key, xxhash64(*key).alias("key")), "key"
        )
        join_condition = expr(
            " AND ".join(f"new.{name} <=> known.{name}" for name in key)
        )
        return (
            batch.rows.alias("new")
            .join(existing_keys.alias("known"), join_condition, "left_anti")
            .drop("key")
        )

    def partitions(self) -> set[str | None]:
        """Return the non-empty partitions. ``None`` denotes attached files, which may span any."""
        return {_get_partition_value(part) for part in self.versions.current().parts}

    def changed_partitions(
        self, old_version: Version, new_version: Version
    ) -> set[str] | None:
        """Return the partitions that differ between two versions, or ``None`` if any might."""
        values = {
            _get_partition_value(part)
            for part in set(old_version.parts) ^ set(new_version.parts)
        }
        return None if None in values else values

    def may_repeat(self) -> PartitionFilter | None:
        """Return a filter for partitions with rows written without the ``distinct`` guarantee."""
        return _non_distinct_partition_filter(self.versions.current().parts)

    def replace(
        self, df: DataFrame, once: Step | None = None, distinct: bool = False
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        base = self.versions.current()
        if not base.includes(once):
            self.versions.publish(base, self._write(df, distinct), once)

    def append(
        self,
        df: DataFrame,
        once: Step | None = None,
        distinct: bool = False,
        gathered: bool = False,
    ) -> None:
        """Append ``df`` to the table."""
        base = self.versions.current()
        if not base.includes(once):
            new_parts = self._write(df, distinct, gathered=gathered)
            self.versions.publish(base, base.parts + new_parts, once)

    def append_and_compact(
        self,
        df: DataFrame,
        once: Step | None = None,
        distinct: bool = False,
        fold: Transform = lambda df: df,
        gathered: bool = False,
    ) -> None:
        """Append ``df``, then compact accumulated parts, applying ``fold`` to their rows.

        Compaction is tiered: ``MERGE_AT`` parts of one generation merge into one of the next. Parts
        per partition and write amplification therefore grow logarithmically with the append count.
        """
        self.append(df, once, distinct, gathered)
        while candidates := _find_compaction_candidates(
            (base := self.versions.current()).parts
        ):
            (generation, all_distinct), parts = min(candidates.items())
            compacted_parts = self._write(
                fold(self._scan(parts)), all_distinct, generation + 1
            )
            unchanged_parts = [part for part in base.parts if part not in parts]
            self.versions.publish(base, unchanged_parts + compacted_parts)

    def append_unseen(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append the rows of ``df`` whose ``key`` is not already in the table."""
        self.append_and_compact(self.unseen(df, key) if self.partitions() else df)

    def rewrite(
        self,
        transform: Transform,
        partitions: PartitionFilter | None = None,
        once: Step | None = None,
        distinct: bool = False,
    ) -> None:
        """Rewrite the selected partitions with ``transform``. The others are not read or copied."""
        base = self.versions.current()
        if not base.includes(once):
            selected_parts, unchanged_parts = _split_parts_by_filter(
                base.parts, partitions
            )
            new_parts = self._write(transform(self._scan(selected_parts)), distinct)
            self.versions.publish(base, unchanged_parts + new_parts, once)

    def compact(self) -> None:
        """Compact the table to one part per partition."""
        self.rewrite(lambda df: df)

    def attach(self, *paths: str) -> None:
        """Register external Parquet files with the table. They are never copied or modified."""
        base = self.versions.current()
        attached_paths = [Folder(self.spark, path).full_name() for path in paths]
        self.versions.publish(base, base.parts + attached_paths)

    def clear(self) -> None:
        """Truncate the table by publishing an empty version."""
        self.versions.publish(self.versions.current(), [])

    def _scan(self, parts: list[str]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self.versions.path_of, parts)
        )

    def _write(
        self, df: DataFrame, distinct: bool, generation: int = 0, gathered: bool = False
    ) -> list[str]:
        df = conform_to_schema(df, self.schema, self._as_of)
        part = (
            f"{self.versions.new_part()}-g{generation}{_DISTINCT if distinct else ''}"
        )
        path = self.versions.path_of(part)
        if self.split_by is None:
            df.write.parquet(path)
            return [part]
        df = df.withColumn(_PARTITION, self.split_by.cast("string"))
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        (
            (df if gathered else df.hint("rebalance", _PARTITION))
            .sortWithinPartitions(_PARTITION, *self._sort_by)
            .write.partitionBy(_PARTITION)
            .parquet(path)
        )
        return [f"{part}/{name}" for name in Folder(self.spark, path).names()]


class MonthlyTable(Table):
    """A table partitioned by the UTC month of ``time_column`` (epoch seconds).

    Out-of-range timestamps are assigned to the first or last supported month.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        time_column: str = "time_utc",
        sort_by: Sequence[str] = ("user_id", "time_utc"),
    ):
        self.time_column = time_column
        month = epoch_to_month(
            f"least(greatest({time_column}, {FIRST_SECOND}), {LAST_SECOND})"
        )
        self.month = when(isnull(time_column), NO_MONTH).otherwise(format_month(month))
        super().__init__(spark, location, schema, self.month, sort_by)

    def read_range(self, start: int | None = None, end: int | None = None) -> DataFrame:
        """Read the rows in ``[start, end)``, pruning months outside the range."""
        return filter_time_range(
            self.read(month_range_filter(start, end)), start, end, self.time_column
        )


class KeyedTable:
    """A merge-on-read table with one row per ``key``. Upserts write only the changed rows.

    Changes are appended, and reads return the latest revision of each key. The table is hashed
    into ``buckets`` by the first key column; only writers need to know the bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: Sequence[str],
        buckets: int = 1,
    ):
        self.schema = schema
        self._key = list(key)
        changelog_schema = extend_schema(schema, revision=LONG, deleted=BOOLEAN)
        self._changes = Table(
            spark, location, changelog_schema, bucket(key[0], buckets), key
        )
        self.versions = self._changes.versions

    def read(self) -> DataFrame:
        return self._settled(self._changes.read())

    def beside(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ``df`` materialized and the stored rows with its keys, pruning other buckets."""
        batch, changes_df = self._changes.read_near(df, self._key)
        keys_df = batch.for_join().select(*self._key)
        return batch.rows, self._settled(
            changes_df.join(keys_df, self._key, "left_semi")
        )

    def upsert(self, df: DataFrame, once: Step | None = None) -> None:
        """Insert or replace by key. Rows whose optional ``deleted`` flag is true are tombstones."""
        changes_df = df.withColumn("revision", lit(self.versions.current().number + 1))
        self._changes.append_and_compact(changes_df, once, fold=self._newest)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return get_first_per_group(changes_df, self._key, [desc("revision")])

    def _settled(self, changes_df: DataFrame) -> DataFrame:
        return (
            self._newest(changes_df)
            .filter("deleted IS NOT TRUE")
            .select(*self.schema.names)
        )


def bucket(column: str, buckets: int) -> Column:
    """Return an expression that hashes an integer or string ``column`` into ``buckets``."""
    return expr(f"crc32(coalesce(string({column}), '')) % {buckets}")


def bucket_filter(values: Iterable[int | str], buckets: int) -> PartitionFilter:
    """Return a filter for the partitions that :func:`bucket` assigns ``values`` to."""
    return value_filter(zlib.crc32(str(value).encode()) % buckets for value in values)


def value_filter(values: Iterable[object]) -> PartitionFilter:
    """Return a filter for the given partition values."""
    names = set(map(str, values))
    return lambda name: name in names


def month_range_filter(start: int | None, end: int | None) -> PartitionFilter | None:
    """Return a filter for the :class:`MonthlyTable` partitions that overlap ``[start, end)``."""
    if start is None and end is None:
        return None
    bounds = (
        FIRST_SECOND if start is None else start,
        LAST_SECOND if end is None else end - 1,
    )
    first, last = (
        epoch_to_month_string(min(max(bound, FIRST_SECOND), LAST_SECOND))
        for bound in bounds
    )
    return lambda month: month != NO_MONTH and first <= month <= last


def _get_partition_value(part: str) -> str | None:
    """Return a part's partition value, or ``None`` if it is attached or unpartitioned."""
    _, separator, value = part.rpartition(f"/{_PARTITION}=")
    return value if separator and is_own(part) else None


def _split_parts_by_filter(
    parts: list[str], partitions: PartitionFilter | None
) -> tuple[list[str], list[str]]:
    """Split ``parts`` into those that may hold rows of the selected ``partitions`` and the rest."""
    selected, pruned = [], []
    for part in parts:
        value = _get_partition_value(part)
        (
            selected
            if partitions is None or value is None or partitions(value)
            else pruned
        ).append(part)
    return selected, pruned


def _non_distinct_partition_filter(parts: list[str]) -> PartitionFilter | None:
    values = {
        _get_partition_value(part)
        for part in parts
        if not (is_own(part) and _DISTINCT in part)
    }
    return None if None in values else value_filter(values)


def _find_compaction_candidates(parts: list[str]) -> dict[tuple[int, bool], list[str]]:
    """Return the parts that are due for compaction, keyed by (generation, distinct flag)."""
    groups = defaultdict(list)
    candidates = defaultdict(list)
    for part in filter(is_own, parts):
        generation_match = re.match(r"data/\w+-g([0-9]+)", part)
        groups[
            int(generation_match[1]) if generation_match else 0,
            _DISTINCT in part,
            _get_partition_value(part),
        ] += [part]
    for (*compaction_key, _), group in groups.items():
        if len(group) >= MERGE_AT:
            candidates[tuple(compaction_key)] += group
    return candidates
