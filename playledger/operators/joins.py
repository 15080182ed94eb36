"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    count,
    expr,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

# Skew detection: the number of hash buckets per shuffle partition, and the fraction of an average
# partition's rows above which a bucket is considered hot.
_LOTS_PER_PARTITION, _HOT_SHARE = 16, 1 / 4


def look_up(
    rows: DataFrame, dimension: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` table on ``key``. Null keys never match.

    Dimensions grow with the data, so there is no broadcast hint: Spark broadcasts small ones and
    shuffles the rest. Adaptive query execution (AQE) then splits skewed keys across tasks, unless
    the join shares its partitioning with an upstream or downstream aggregate. Wrapping the key in
    a no-op expression before and after the join prevents this by forcing a separate shuffle.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    noop_projection = {
        join_keys[0]: expr(f"greatest(`{join_keys[0]}`, `{join_keys[0]}`)")
    }
    return rows.join(
        dimension.withColumns(noop_projection), join_keys, how
    ).withColumns(noop_projection)


def with_match_flag(
    rows: DataFrame, other: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether ``key`` has a match in ``other``."""
    other_keys = other.select(key).distinct().withColumn(flag_col, lit(True))
    return look_up(rows, other_keys, key).withColumn(flag_col, isnotnull(flag_col))


def anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is null or has no match in ``other``."""
    return look_up(rows, other.select(key).distinct(), key, "left_anti").selectExpr(
        *rows.columns
    )


def split_skewed_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``(non_skewed, skewed)`` DataFrames by the frequency of ``key``.

    Keys are counted in hash buckets, so only a few counts per partition are collected, and a rare
    key that shares a bucket with a hot key is also treated as skewed. Null counts as a regular key.
    The input is scanned for the count and for each output, so materialize it if it is expensive.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(key), _LOTS_PER_PARTITION * num_partitions)
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    skew_threshold = _HOT_SHARE * sum(bucket_sizes.values()) / num_partitions
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
    return rows.filter(~is_skewed), rows.filter(is_skewed)


def join_in_blocks(
    left: DataFrame, right: DataFrame, key: str, block_size: int = 256
) -> DataFrame:
    """Run a salted inner join on a ``key`` that may be skewed on both sides.

    Each side is hashed into blocks of about ``block_size`` distinct rows and replicated, so that
    every pair of blocks gets its own join key. Both inputs are scanned twice.
    """
    num_blocks = ceil(count("*") / block_size)
    block_counts = left.groupBy(key).agg(num_blocks.alias("downs"))
    block_counts = block_counts.join(
        right.groupBy(key).agg(num_blocks.alias("acrosses")), key
    )

    def salt_and_replicate(
        df: DataFrame,
        salt_col: str,
        count_col: str,
        other_salt_col: str,
        other_count_col: str,
    ) -> DataFrame:
        return look_up(df, block_counts, key, "inner").select(
            *df.columns,
            pmod(xxhash64(*df.columns), count_col).alias(salt_col),
            expr(f"explode(sequence(0, {other_count_col} - 1)) AS {other_salt_col}"),
        )

    salted_left = salt_and_replicate(left, "down", "downs", "across", "acrosses")
    salted_right = salt_and_replicate(right, "across", "acrosses", "down", "downs")
    return salted_left.join(salted_right.hint("merge"), [key, "down", "across"]).drop(
        "down", "across"
    )


def set_signature(column: str) -> Column:
    """Aggregate already distinct values into a set signature: a count and two 64-bit hashes."""
    hashes = (bit_xor(xxhash64(lit(seed), column)) for seed in (1, 2))
    return struct(count("*"), *hashes)
