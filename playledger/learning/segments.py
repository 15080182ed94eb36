"""Cluster listeners into taste segments with k-means over the tags of the artists they play.

Each tag is a separate dimension, regardless of the number of tags. Profiles are partitioned into
blocks once and never reshuffled. An iteration shuffles only the tags of listeners whose segment
changed, so the long tail of iterations with few reassignments is very cheap.
"""

from __future__ import annotations

import math
from contextlib import ExitStack
from functools import partial, reduce
from itertools import count
from operator import or_

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit, min_by, struct

from playledger.learning import centres
from playledger.operators.enrich import get_tags_by_mbid
from playledger.operators.joins import look_up
from playledger.operators.ranking import with_row_number
from playledger.session import materialize, materialize_as_table

# Block sizes in (listener, tag) pairs: a small block is not worth splitting; a large fills a task.
_SMALL_BLOCK, _LARGE_BLOCK = 1 << 18, 1 << 21

_CHECKPOINT_PASSES = 10

_PLACED = "user_id BIGINT, tagged_plays BIGINT, segment INT, distance DOUBLE"


def build_taste_profiles(plays: DataFrame, artist_tags: DataFrame) -> DataFrame:
    """Return ``(user_id, tagged_plays, tag, weight)``: plays per tag, L2-normalized by listener."""
    tags = get_tags_by_mbid(artist_tags)
    artist_plays = plays.groupBy("user_id", "artist_mbid").agg(
        expr("count(*) AS plays")
    )
    tagged_artists = tags.select("artist_mbid").distinct()
    tagged_plays = materialize(
        look_up(artist_plays, tagged_artists, "artist_mbid", "inner")
    )
    by_user_tag = look_up(tagged_plays, tags, "artist_mbid", "inner").groupBy(
        "user_id", "tag"
    )
    tag_counts = by_user_tag.agg(expr("double(sum(plays)) AS plays"))
    norms = tag_counts.groupBy("user_id").agg(
        expr("sqrt(sum(plays * plays)) AS length")
    )
    totals = tagged_plays.groupBy("user_id").agg(expr("sum(plays) AS tagged_plays"))
    return look_up(tag_counts, totals.join(norms, "user_id"), "user_id").selectExpr(
        "user_id", "tagged_plays", "tag", "plays / length AS weight"
    )


def segment_listeners(
    profiles: DataFrame, segments: int = 8, seed: int = 1
) -> DataFrame:
    """Run k-means to convergence and return ``(user_id, tagged_plays, segment)``.

    All listeners start in segment 0. While empty segments remain, each iteration seeds one with a
    listener sampled by squared distance, as in k-means++. Some segments stay empty if there are
    fewer distinct profiles than segments.
    """
    profiles = materialize_as_table(profiles)
    spark = profiles.sparkSession
    valid_profiles = profiles.filter("user_id IS NOT NULL")
    null_users = (
        profiles.filter("user_id IS NULL").select("user_id", "tagged_plays").distinct()
    )
    unassigned = null_users.withColumn("segment", lit(None).cast("int"))
    if not (num_entries := valid_profiles.count()):
        return unassigned
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_entries / _SMALL_BLOCK)
    )
    parts = max(parallelism, math.ceil(num_entries / _LARGE_BLOCK))
    blocks = _build_profile_blocks(valid_profiles, parts).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    tags = blocks.flatMap(partial(centres.tags_by_shard, shards=parts)).reduceByKey(
        or_, parts
    )
    routes = tags.mapValues(centres.routes).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _run_kmeans(spark, blocks, routes, parts, segments, seed).union(
            unassigned
        )
    finally:
        blocks.unpersist()
        routes.unpersist()


def _build_profile_blocks(profiles: DataFrame, parts: int) -> RDD:
    """Partition profiles into ``parts`` numbered blocks, replacing each tag with its index."""
    tag_indices = with_row_number(profiles.select("tag").distinct(), "slot")
    listeners = (
        look_up(profiles, tag_indices.hint("merge"), "tag")
        .repartition(parts, "user_id")
        .groupBy("user_id", "tagged_plays")
        .agg(expr("collect_list(struct(slot, weight)) AS entries"))
        .select("user_id", "tagged_plays", "entries.slot", "entries.weight")
    )
    return listeners.rdd.mapPartitionsWithIndex(centres.packed).partitionBy(parts)


def _run_kmeans(
    spark: SparkSession, blocks: RDD, routes: RDD, parts: int, segments: int, seed: int
) -> DataFrame:
    """Update centroids and assignments until they converge and no empty segment can be seeded."""

    def merge_by_key(*rdds: RDD) -> RDD:
        """Merge the dicts for each key. The RDDs are co-partitioned, so there is no shuffle."""
        return reduce(RDD.union, rdds).reduceByKey(or_, parts)

    def to_df(assignments: RDD) -> DataFrame:
        return spark.createDataFrame(
            merge_by_key(blocks, assignments).values().flatMap(centres.rows), _PLACED
        )

    assignments = blocks.mapValues(partial(centres.first_places, segments=segments))
    *sizes, _ = assignments.values().map(centres.tally).sum().tolist()
    with ExitStack() as cache_cleanup:
        for iteration in count():
            shard_deltas = merge_by_key(blocks, assignments).flatMap(
                partial(centres.changes_by_shard, shards=parts)
            )
            block_deltas = merge_by_key(
                routes, shard_deltas.partitionBy(parts)
            ).flatMap(centres.changes_by_block)
            state = merge_by_key(
                blocks, assignments, block_deltas.partitionBy(parts)
            ).mapValues(centres.updated)
            state.persist(StorageLevel.MEMORY_AND_DISK)
            if (iteration + 1) % _CHECKPOINT_PASSES == 0:
                state.checkpoint()
            with cache_cleanup.pop_all():
                cache_cleanup.callback(state.unpersist)
                squared_norms = state.values().map(centres.squares).sum()

            assignments = state.mapValues(
                partial(centres.nearest, sizes=sizes, squares=squared_norms)
            )
            *sizes, num_reassigned = (
                assignments.values().map(centres.tally).sum().tolist()
            )
            sampled = (
                _sample_by_distance(to_df(assignments), f"{seed}, {iteration}")
                if 0 in sizes
                else None
            )
            if sampled and sizes[sampled.segment] > 1:
                new_segment = sizes.index(0)
                seed_segment = partial(
                    centres.with_member, user_id=sampled.user_id, segment=new_segment
                )
                assignments = merge_by_key(blocks, assignments).mapValues(seed_segment)
                sizes[new_segment], sizes[sampled.segment] = (
                    1,
                    sizes[sampled.segment] - 1,
                )
            elif not num_reassigned:
                return materialize_as_table(to_df(assignments).drop("distance"))


def _sample_by_distance(listeners: DataFrame, lot: str) -> Row | None:
    """Sample one listener with probability proportional to ``distance`` (already squared)."""
    sampling_key = f"-ln((pmod(xxhash64({lot}, user_id), {1 << 40}) + 0.5D) / {1 << 40}) / distance"
    sampled = min_by(struct("user_id", "segment"), expr(sampling_key))
    return (
        listeners.filter(col("distance") > centres.DISTANCE_TOLERANCE)
        .agg(sampled)
        .first()[0]
    )
