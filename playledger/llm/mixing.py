"""Mix sources according to target weights and distribute the result across shards.

Each source's documents are concatenated in random order, once per epoch, up to the source's target.
This stream is split into blocks, and the block count is the source's quota. A binary tree over the
shards splits all quotas using multivariate hypergeometric draws, so the shards follow the same
distribution as a global shuffle of the blocks and every quota is met exactly. Each shard then takes
a disjoint range of a permutation of each source's blocks and shuffles their documents locally.

Planning uses only document sizes. Document text is shuffled only in :func:`get_mixed_documents`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from playledger.llm import draws
from playledger.llm.documents import deduplicate_by_key, document_key, text_or_empty
from playledger.operators.joins import look_up
from playledger.operators.ranking import with_position
from playledger.session import Snapshot, materialize, create_snapshot

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CONTENT_COLUMNS = ("source", "text")
_RANGE_BUCKET_BITS = 12
_LEVELS_PER_STAGE = 3


@dataclass(frozen=True)
class MixPlan:
    """The sampling and sharding plan for a data mix.

    ``documents`` has one row per document: ``key, source, size, source_size, target``. ``copies``
    has one row per sampled copy: ``key, size, epoch, taken, shard, position``.
    """

    documents: DataFrame
    copies: DataFrame


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, cycling ``weights`` over sources by code point, nulls last."""
    sources = with_position(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return sources.select(
        "source", lit([float(w) for w in weights])[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 4096,
    shard_blocks: int = 256,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``fraction`` of all words across sources by ``weights``, rows of (source, weight).

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    to the other sources by weight. Targets are met to the nearest word, so a source's last copy may
    be partial. No document repeats until its whole source has been sampled. Shards hold up to
    ``shard_blocks`` blocks of ``block_words`` words; a copy belongs to the block it starts in.

    The plan depends on ``seed`` but not on row order or partitioning. Null is treated as a regular
    source. Sources without a positive weight and documents without words are never sampled. Rows
    are deduplicated on id, source and text.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    keyed = docs.select(
        document_key(*_CONTENT_COLUMNS).alias("key"), "source", _source_join_key(), size
    )
    sizes = materialize(keyed.distinct())
    sources = _compute_source_targets(sizes, weights, fraction, max_epochs, block_words)
    documents = look_up(sizes, sources.for_join(), "stream")

    doc_offsets = _with_shuffled_offsets(
        documents.filter("size > 0"), ["stream"], "key", "size", seed
    )
    copies = (
        doc_offsets.filter("start < words")
        .selectExpr(
            "*", "explode(sequence(0, (words - start - 1) div source_size)) AS epoch"
        )
        .withColumn("start", expr("start + epoch * source_size"))
        .selectExpr(
            *("stream", "key", "size", "epoch"),
            "least(size, words - start) AS taken",
            f"start div {block_words} AS block",
        )
    )
    blocks = assign_blocks_to_shards(
        sources.rows.select("stream", "quota"), shard_blocks, seed
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "key", "epoch"), "key"
    )
    sharded_copies = copies.join(blocks, ["stream", "block"]).select(
        "key",
        "size",
        "epoch",
        "taken",
        "shard",
        row_number().over(shuffle_window).alias("position"),
    )
    return MixPlan(
        documents.select("key", "source", "size", "source_size", "target"),
        sharded_copies,
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return the number of sampled words (``taken``) and ``copies`` for every document."""
    totals = plan.copies.groupBy("key").agg(
        F.sum("taken").alias("taken"),
        count("*").alias("copies"),
        F.min("shard").alias("first_shard"),
    )
    return plan.documents.join(totals, "key", "left").selectExpr(
        *("key.doc_id", "size", "source_size", "target"),
        *(
            "coalesce(taken, 0) AS taken",
            "source",
            "coalesce(copies, 0) AS copies",
            "first_shard",
        ),
    )


def get_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return ``(shard, position, document)`` per sampled copy, partitioned by shard and sorted.

    ``document`` is the full row from ``docs``. Text is never truncated: a partial copy (at most one
    per source) is included in full if the plan samples at least half of it, and dropped otherwise.
    """
    selected = plan.copies.filter("2 * taken >= size").select(
        "key", "shard", "position"
    )
    joined = (
        deduplicate_by_key(docs, *_CONTENT_COLUMNS)
        .join(selected, "key")
        .select("shard", "position", "document")
    )
    shard_window = Window.partitionBy("shard").orderBy("position")
    sharded = joined.repartition("shard").sortWithinPartitions("shard", "position")
    return sharded.withColumn("position", row_number().over(shard_window))


def assign_blocks_to_shards(
    quotas: DataFrame, shard_blocks: int, seed: int = 0
) -> DataFrame:
    """Return ``(stream, block, shard)`` for blocks 0 to ``quota - 1`` of every ``(stream, quota)``.

    Shard sizes differ by at most one block. Each intermediate row represents one stream in one tree
    node. The node covers shards ``[low, high)`` and its blocks are ordered by stream, with the row's
    blocks at ``[start, stop)``. ``dealt`` counts the stream's blocks assigned to earlier shards.
    """
    total_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
    num_shards = max(1, -(-total_blocks // shard_blocks))

    def block_count_sql(low: str, high: str) -> str:
        per_shard, remainder = divmod(total_blocks, num_shards)
        return f"({per_shard}L * ({high} - {low}) + least({high}, {remainder}L) - least({low}, {remainder}L))"

    left_count_sql = draws.count_sampled_before(
        "bound",
        block_count_sql("low", "high"),
        block_count_sql("low", "mid"),
        f"{seed}, low, high",
    )
    nodes = _with_shuffled_offsets(
        quotas.filter("quota > 0"), [], "stream", "quota", seed
    ).selectExpr(
        *("stream", "quota", "0L AS low", f"{num_shards}L AS high"),
        *("start", "start + quota AS stop", "0L AS dealt"),
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("mid", expr("(low + high) div 2"))
            .withColumn(
                "cut", expr(f"transform(array(start, stop), bound -> {left_count_sql})")
            )
            .selectExpr(
                *("stream", "quota"),
                """stack(2, low, mid, cut[0], cut[1], dealt,
                            mid, high, start - cut[0], stop - cut[1], dealt + cut[1] - cut[0])
                   AS (low, high, start, stop, dealt)""",
            )
            .filter("start < stop")
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(_get_num_partitions(nodes), "stream", "low")
    block_indices = nodes.selectExpr(
        "*", "explode(sequence(dealt, dealt + stop - start - 1)) AS turn"
    )
    block_sql = draws.permute_index("turn", "quota", f"{seed}, stream")
    return block_indices.selectExpr(
        "stream", f"explode(array({block_sql})) AS block", "low AS shard"
    )


def _get_num_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    Passing an explicit count stops AQE from coalescing partitions that are small but expensive.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return expr("coalesce('=' || source, '') AS stream")


def _compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    fraction: float,
    max_epochs: int,
    block_words: int,
) -> Snapshot:
    """Compute each source's ``target``, its rounded count of ``words`` and its block ``quota``."""
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.max("weight").alias("weight"))
    )
    source_sizes = sizes.groupBy("stream").agg(F.sum("size").alias("source_size"))
    sources = create_snapshot(
        source_sizes.join(source_weights, "stream", "left"), words=F.sum("source_size")
    )
    word_budget = fraction * (sources.measures["words"] or 0)
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    max_words = col("source_size") * max_epochs

    # Water-filling: each source that hits its cap raises the words per unit weight for the others.
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        capped_words, uncapped_weight = sources.rows.agg(
            F.sum(when(is_capped, max_words)), F.sum(when(~is_capped, weight))
        ).first()
        new_words_per_weight = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if new_words_per_weight <= words_per_weight:
            break
        words_per_weight = new_words_per_weight

    targets = sources.rows.withColumn(
        "target", least(weight * words_per_weight, max_words)
    )
    return create_snapshot(
        targets.withColumn("words", expr("bigint(round(target))"))
        .withColumn("quota", expr(f"(words + {block_words - 1}) div {block_words}"))
        .drop("weight")
    )


def _with_shuffled_offsets(
    df: DataFrame, group_cols: list[str], key_col: str, size_col: str, seed: int
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size_col`` per group, in random key order.

    Rows are ordered by a seeded hash of ``key_col``. The hash range is split into 4,096 buckets
    that are summed separately, so no single task has to process a whole group.
    """
    bucket_cols = [*group_cols, "stretch"]
    hashed = df.withColumn("lot", xxhash64(lit(seed), key_col))
    hashed = hashed.withColumn("stretch", shiftright("lot", 64 - _RANGE_BUCKET_BITS))
    bucket_offset = F.sum("length").over(
        Window.partitionBy(*group_cols).orderBy("stretch")
    ) - col("length")
    bucket_sizes = hashed.groupBy(*bucket_cols).agg(F.sum(size_col).alias("length"))
    local_offset = F.sum(size_col).over(
        Window.partitionBy(*bucket_cols).orderBy("lot", key_col)
    ) - col(size_col)
    return (
        hashed.join(
            bucket_sizes.select(*bucket_cols, bucket_offset.alias("before")),
            bucket_cols,
        )
        .withColumn("start", col("before") + local_offset)
        .drop("lot", "stretch", "before")
    )
