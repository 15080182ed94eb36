"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each distinct fingerprint gets a table of its Hamming distances to 64 reference fingerprints, the
pivots. By the triangle inequality, the difference between two tables in any coordinate is a lower
bound on the Hamming distance between their fingerprints. Pairs whose bound exceeds the threshold
are pruned, and the remaining candidates are verified with the exact distance.

The tables also drive candidate generation. The last 33 pivots form a staircase, each with two more
bits set than the previous one, so flipping a bit changes exactly one step (the difference between
adjacent distances). When the steps are split into k + 3 contiguous runs, two fingerprints within
k bits match in at least three runs. Each combination of three runs defines a blocking key, called a
cell, and only fingerprints that share a cell are compared. This produces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr
from xxhash import xxh64_intdigest

from playledger.llm.batches import (
    lists_from_offsets,
    get_parent_indices,
    with_arrow_column,
)
from playledger.llm.documents import deduplicate_by_key, document_key, text_or_empty
from playledger.llm.links import UnionFind, assign_tiles, with_component_min
from playledger.operators.joins import look_up
from playledger.session import materialize_as_table

SHINGLE_SEED = 42

_NUM_STEPS = 32
_MIN_MATCHING_RUNS = 3
_RANDOM_PIVOTS = [xxh64_intdigest(b"pivot", seed) for seed in range(31)]
_STAIRCASE_PIVOTS = [4**step - 1 for step in range(_NUM_STEPS + 1)]
_PIVOTS = np.array(_RANDOM_PIVOTS + _STAIRCASE_PIVOTS, np.uint64)
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words returns 0. The result
    is signed to match Spark's integer types.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while (batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, with a hexadecimal fingerprint.

    Fingerprints are linked if their Hamming distance is at most ``max_bits``, and ``component_id``
    is the smallest id in the connected component. Null and empty texts are linked like any other.
    Duplicate rows are allowed, and ``component_id`` is null only if all ids in the group are null.
    """
    return _with_canonical_key(docs, shingle_words, max_bits).selectExpr(
        "key.doc_id",
        "lpad(lower(hex(node)), 16, '0') AS fingerprint",
        "keeper.doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep exactly one full row, with the smallest id, per :func:`group_near_duplicates` group."""
    canonical_keys = (
        _with_canonical_key(docs, shingle_words, max_bits)
        .filter("key = keeper")
        .select("key")
    )
    return (
        deduplicate_by_key(docs, "text")
        .join(canonical_keys.distinct(), "key")
        .select("document.*")
    )


def link_fingerprints(
    nodes: DataFrame, max_bits: int = 3, part_rows: int = 1024
) -> DataFrame:
    """Return ``(source, target)`` edges with the same connectivity as all pairs within ``max_bits``.

    ``nodes`` holds distinct fingerprints in its ``node`` column. Tasks reduce their edges to a
    spanning forest, so a dense cluster of fingerprints does not emit a row for every pair.
    """
    if not 0 <= max_bits <= _NUM_STEPS - _MIN_MATCHING_RUNS:
        raise ValueError(
            f"max_bits must lie between 0 and {_NUM_STEPS - _MIN_MATCHING_RUNS}."
        )
    assign_cells = partial(_assign_cells, max_bits=max_bits)
    with_cells = with_arrow_column(
        nodes.select("node"), "cells", "array<bigint>", nodes.node, lambda: assign_cells
    )
    node_cells = with_cells.select("node", explode("cells").alias("cell"))
    tiles = (
        assign_tiles(node_cells, ["cell"], part_rows)
        .repartition("cell", "tile")
        .groupBy("cell", "tile")
        .agg(expr("sort_array(collect_list(struct(side, node))) AS members"))
        .filter("size(members) > 1")
    )
    link_tiles = partial(_link_tiles, max_bits=max_bits)
    return (
        tiles.select("members")
        .mapInArrow(link_tiles, "source bigint, target bigint")
        .distinct()
    )


def _with_canonical_key(
    docs: DataFrame, shingle_words: int, max_bits: int
) -> DataFrame:
    """Return each row's ``key``, fingerprint (``node``) and group's minimum key (``keeper``)."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    keyed = docs.select(document_key("text").alias("key"), "text")
    hashed = with_arrow_column(
        keyed,
        "node",
        "bigint",
        text_or_empty().cast("binary"),
        lambda: compute_fingerprints,
    )
    doc_fingerprints = materialize_as_table(hashed.drop("text"))
    nodes = materialize_as_table(
        doc_fingerprints.groupBy("node").agg(F.min("key").alias("first"))
    )
    edges = materialize_as_table(link_fingerprints(nodes.repartition("node"), max_bits))
    return look_up(
        doc_fingerprints, with_component_min(nodes, edges, "first", "keeper"), "node"
    )


def _compute_pivot_distances(
    fingerprints: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    bits = fingerprints.view(np.uint64)
    return np.stack([np.bitwise_count(bits ^ pivot) for pivot in pivots], axis=1).view(
        np.int8
    )


def _assign_cells(fingerprints: pa.Array, max_bits: int) -> pa.ListArray:
    """Return the cells (blocking keys) of each fingerprint.

    A cell has one base-4 digit per step: 0, 1 or 2 if the pivot distance decreases, is unchanged
    or increases, and 3 if the step is masked out.
    """
    distances = _compute_pivot_distances(
        fingerprints.to_numpy(), _PIVOTS[-_NUM_STEPS - 1 :]
    )
    digits = (np.diff(distances, axis=1) // 2 + 1).astype(np.uint64)
    place_values = np.uint64(4) ** np.arange(_NUM_STEPS, dtype=np.uint64)
    run_masks = [
        3 * int(run.sum())
        for run in np.array_split(place_values, max_bits + _MIN_MATCHING_RUNS)
    ]
    cell_masks = np.array(
        [sum(masks) for masks in combinations(run_masks, max_bits)], np.uint64
    )
    cells = (digits @ place_values)[:, None] | cell_masks
    return lists_from_offsets(
        cells.view(np.int64).ravel(), np.arange(len(cells) + 1) * len(cell_masks)
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = batch["members"]
        nodes, node_indices = np.unique(
            tiles.flatten().field("node"), return_inverse=True
        )
        bits = nodes.view(np.uint64)
        packed_distances = (
            _compute_pivot_distances(nodes, _PIVOTS).view(np.int64).T.copy()
        )
        union_find = UnionFind(len(nodes))
        for left, right in _iter_candidate_pairs(tiles):
            left = node_indices[left]
            right = node_indices[right]
            for distances in packed_distances:
                lower_bounds = np.abs(
                    distances[left].view(np.int8) - distances[right].view(np.int8)
                )
                is_candidate = (lower_bounds > max_bits).view(np.int64) == 0
                left = left[is_candidate]
                right = right[is_candidate]
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_bits
            union_find.link(left[is_match], right[is_match])
        roots = nodes[union_find.roots()]
        yield pa.record_batch(
            {"source": nodes[roots != nodes], "target": roots[roots != nodes]}
        )


def _iter_candidate_pairs(
    tiles: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays pairing each tile member with its first candidate, its second, and so on."""
    tile_indices = get_parent_indices(tiles)
    sides = tiles.flatten().field("side").to_numpy()
    ends = np.cumsum(np.diff(tiles.offsets))
    right_starts = ends - np.bincount(tile_indices[sides > 0], minlength=len(tiles))
    left = np.flatnonzero(sides <= 0)
    right = np.where(sides[left] == 0, left + 1, right_starts[tile_indices[left]])
    stops = ends[tile_indices[left]]
    while (in_bounds := right < stops).any():
        left = left[in_bounds]
        right = right[in_bounds]
        stops = stops[in_bounds]
        yield left, right
        right = right + 1
