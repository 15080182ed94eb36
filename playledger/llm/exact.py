"""Exact deduplication using an extendible hash index on shared storage.

A text's *key* is its hash. The *directory* maps the leading bits of a key, its *slot*, to a
*bucket*, and doubles whenever a bucket exceeds its capacity. Each task owns a range of buckets. It
sorts texts with the same key into a hash *chain* with one *link* per distinct text, so equality is
always checked on the bytes and hash collisions cannot cause false matches.

Splitting a bucket cannot separate duplicates of the same text. Hot keys are therefore salted across
overflow *pages* in different partitions, and only one copy of each text per page is compared later.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc_nulls_last,
    least,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    size,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from playledger.llm.documents import text_or_empty
from playledger.operators.joins import look_up
from playledger.session import new_scratch_path, create_snapshot

_ENTRY_BYTES = 64
_MIN_BUCKET_BYTES = 1 << 16
_MAX_BUCKET_BYTES = 1 << 27
_PAGES_PER_BUCKET = 4

# A directory with more slots and overflow keys than this uses a shuffle join instead of a
# broadcast. Two million slots of 128 MB cover about 100 TB.
_MAX_BROADCAST_ITEMS = 1 << 22


@dataclass(frozen=True)
class HashIndex:
    """A hash index written by :func:`build_index`.

    ``directory`` has one row per slot. ``entries`` has one row per indexed row; the head entry of
    each link also stores the full source row as ``document``.
    """

    directory: DataFrame
    entries: DataFrame
    key_bits: int
    depth: int


def build_index(
    docs: DataFrame,
    location: str | None = None,
    bucket_bytes: int | None = None,
    key_bits: int = 63,
) -> HashIndex:
    """Index the texts of ``docs`` at a new ``location``, by default a shared scratch path.

    Texts are compared byte for byte, and null equals the empty string. ``bucket_bytes`` is the
    bucket capacity, by default a quarter of a shuffle partition. Neither it nor ``key_bits``
    affects the results. Texts are scanned twice and shuffled once.
    """
    spark = docs.sparkSession
    location = location or new_scratch_path(spark)
    row_bytes = octet_length(text_or_empty()).cast("bigint") + _ENTRY_BYTES
    row_sizes = docs.select(_key(key_bits).alias("key"), row_bytes.alias("bytes"))
    key_stats = create_snapshot(
        row_sizes.groupBy("key").agg(
            F.sum("bytes").alias("bytes"), count("*").alias("rows")
        ),
        total=F.sum("bytes"),
    )
    total_bytes = key_stats.measures["total"] or 0
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        total_bytes // _MAX_BUCKET_BYTES,
    )
    capacity = bucket_bytes or max(
        _MIN_BUCKET_BYTES, total_bytes // (4 * num_partitions)
    )

    slots, depth = _build_directory(key_stats.rows, capacity, key_bits)
    directory = create_snapshot(
        slots, items=F.sum(1 + coalesce(size("overflow"), lit(0)))
    )
    directory.rows.withColumns(
        {"key_bits": lit(key_bits), "depth": lit(depth)}
    ).write.parquet(f"{location}/directory")

    can_broadcast = directory.measures["items"] <= _MAX_BROADCAST_ITEMS
    num_pages = try_element_at("overflow", col("key"))
    salt = xxhash64("document.doc_id", spark_partition_id())
    base_partition = shiftright(col("bucket") * num_partitions, depth)
    routed = (
        docs.select(_key(key_bits).alias("key"), struct("*").alias("document"))
        .withColumns({"slot": shiftright("key", key_bits - depth), "lot": salt})
        .join(broadcast(directory.rows) if can_broadcast else directory.rows, "slot")
        .select("bucket", "key", pmod("lot", num_pages).alias("page"), "document")
        .withColumn(
            "owner",
            pmod(base_partition + coalesce("page", lit(0)), num_partitions).cast("int"),
        )
    )
    _build_hash_chains(routed.repartitionById(num_partitions, "owner")).write.parquet(
        f"{location}/entries"
    )
    return HashIndex(
        directory.rows, spark.read.parquet(f"{location}/entries"), key_bits, depth
    )


def open_index(spark: SparkSession, location: str) -> HashIndex:
    """Load the index that :func:`build_index` wrote to ``location``."""
    directory = spark.read.parquet(f"{location}/directory")
    key_bits, depth = directory.select("key_bits", "depth").first()
    entries = spark.read.parquet(f"{location}/entries")
    return HashIndex(directory.drop("key_bits", "depth"), entries, key_bits, depth)


def group_exact_duplicates(index: HashIndex) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every indexed row.

    Among duplicates, the row with the largest id is kept; null ids rank lowest. Rows that share
    an id are counted separately, and exactly one row per group is marked ``kept``.
    """
    entries = index.entries
    regular = entries.filter("page IS NULL").withColumn("kept", col("is_head"))
    overflow_entries = entries.filter("page IS NOT NULL").drop("keep_id", "group_size")
    merged = overflow_entries.join(
        _merge_overflow_pages(entries), ["key", "page", "link"]
    )
    overflow = merged.withColumn("kept", col("is_head") & col("holds_keeper"))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return regular.select(*columns).unionByName(overflow.select(*columns))


def get_distinct_documents(index: HashIndex) -> DataFrame:
    """Read the full rows that :func:`group_exact_duplicates` keeps directly from the index."""
    regular = index.entries.filter("is_head AND page IS NULL").select("document.*")
    return regular.union(
        _merge_overflow_pages(index.entries).filter("holds_keeper").select("document.*")
    )


def filter_unseen_documents(docs: DataFrame, index: HashIndex) -> DataFrame:
    """Return the rows in a new batch of ``docs`` whose text is not in the index.

    The directory identifies the buckets to probe. For a small batch, no other entries are shuffled.
    """
    probes = docs.select(
        _key(index.key_bits).alias("key"),
        text_or_empty().alias("text"),
        struct("*").alias("row"),
    )
    slot = shiftright("key", index.key_bits - index.depth).alias("slot")
    probe_keys = probes.select("key", slot).distinct().join(index.directory, "slot")
    candidates = create_snapshot(probe_keys.select("bucket", "key")).thin(
        index.entries, "bucket", "key"
    )
    indexed_texts = (
        candidates.filter("is_head")
        .select("key", _stored_text().alias("text"))
        .distinct()
    )
    return look_up(probes, indexed_texts, ["key", "text"], "left_anti").select("row.*")


def _key(key_bits: int) -> Column:
    return shiftrightunsigned(xxhash64(text_or_empty()), 64 - key_bits)


def _stored_text() -> Column:
    return coalesce("document.text", lit(""))


def _build_directory(
    key_stats: DataFrame, capacity: int, key_bits: int
) -> tuple[DataFrame, int]:
    """Return the directory ``(slot, bucket, local_depth, overflow)`` and its global depth.

    A bucket is identified by its first slot. ``overflow`` maps keys to their page counts. Doubling
    starts at the depth below which the average bucket would exceed its capacity anyway.
    """
    page_bytes = max(1, capacity // _PAGES_PER_BUCKET)
    load = F.sum(least("bytes", lit(page_bytes))).alias("load")
    min_buckets = max(1, (key_stats.agg(load).first()["load"] or 0) // capacity)
    depth = min(key_bits, int(math.log2(min_buckets)))
    directory = key_stats.sparkSession.range(1 << depth).selectExpr(
        "id AS slot", "id AS bucket", f"{depth} AS local_depth"
    )
    while True:
        slot = shiftright("key", key_bits - depth).alias("slot")
        oversized_slots = create_snapshot(
            key_stats.groupBy(slot).agg(load).filter(col("load") > capacity)
        )
        if oversized_slots.count == 0:
            break
        depth += 1
        directory = (
            directory.join(oversized_slots.for_join(), "slot", "left")
            .selectExpr("*", "explode(array(2 * slot, 2 * slot + 1)) AS half")
            .selectExpr(
                "half AS slot",
                "if(load IS NULL, 2 * bucket, half) AS bucket",
                f"if(load IS NULL, local_depth, {depth}) AS local_depth",
            )
        )

    num_pages = least("rows", ceil(col("bytes") / page_bytes))
    overflow = map_from_entries(collect_list(struct("key", num_pages))).alias(
        "overflow"
    )
    return (
        directory.join(
            key_stats.filter(num_pages > 1).groupBy(slot).agg(overflow), "slot", "left"
        ),
        depth,
    )


def _build_hash_chains(partitioned_docs: DataFrame) -> DataFrame:
    """Build each partition's index entries. All windows reuse a single sort by key and text."""
    chain_cols = ["owner", "bucket", "key", "page"]
    id_desc = desc_nulls_last("doc_id")
    text_window = Window.partitionBy(*chain_cols, "text").orderBy(id_desc)
    unbounded_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = (
        partitioned_docs.withColumns(
            {"text": _stored_text(), "doc_id": col("document.doc_id")}
        )
        .sortWithinPartitions(*chain_cols, "text", id_desc)
        .withColumns(
            {
                "is_head": row_number().over(text_window) == 1,
                "keep_id": F.max("doc_id").over(unbounded_window),
                "group_size": count("*").over(unbounded_window),
                "link": dense_rank().over(
                    Window.partitionBy(*chain_cols).orderBy("text")
                ),
            }
        )
    )
    return ranked.select(
        *(
            "bucket",
            "key",
            "page",
            "link",
            "is_head",
            "doc_id",
            "keep_id",
            "group_size",
        ),
        sha2("text", 256).alias("text_sha256"),
        when(col("is_head"), col("document")).alias("document"),
    )


def _merge_overflow_pages(entries: DataFrame) -> DataFrame:
    """Return each overflow link with its text's ``keep_id`` and ``group_size`` across all pages."""
    heads = entries.filter("is_head AND page IS NOT NULL").withColumn(
        "text", _stored_text()
    )
    totals = heads.groupBy("key", "text").agg(
        F.max(struct("keep_id", "page")).alias("keeper"),
        F.sum("group_size").alias("copies"),
    )
    return look_up(heads, totals, ["key", "text"], "inner").selectExpr(
        *("key", "page", "link", "document", "keeper.keep_id"),
        "copies AS group_size",
        "page = keeper.page AS holds_keeper",
    )
