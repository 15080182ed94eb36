"""Near-duplicate detection by cosine similarity, using a subspace pigeonhole join.

Unit vectors with a cosine similarity of at least c are within a squared distance of 2 - 2c. Vectors
are randomly rotated and split into blocks of a few dimensions, and each block gets a proportional
share of that distance budget. A similar pair cannot exceed its share in every block, so a range
join per block finds all similar pairs. Candidates are then verified by exact cosine similarity.

Each range join uses a grid. A vector is replicated to every cell within half the block's radius, so
two vectors in range both land in the cell containing their midpoint. A pair is counted only in that
cell, and only in the first block where it is in range. Tasks can therefore emit link counts and a
union-find forest instead of the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size

from playledger.llm.batches import limit_arrow_batch_size
from playledger.llm.links import UnionFind, assign_tiles, with_component_min
from playledger.operators.joins import look_up
from playledger.session import materialize_as_table, create_snapshot

_CELL_KEY = ["scope", "cuts", "block", "cell"]
_ENTRY_SCHEMA = "scope bigint, cuts int, node bigint, copies bigint, vector {}, block int, cell bigint"
_ROWS_PER_BATCH = 256
_ROUNDING_TOLERANCE = 1e-9


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    block_size: int = 8,
    cell_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Rows are linked if their labels match and their double-precision cosine similarity is at least
    ``min_cosine``. The other arguments do not affect recall: ``cell_rows`` is the target number of
    vectors per grid cell. ``component_id`` is the smallest id in the row's connected component.

    A row has no links if its id or label is null, or if its vector is null, empty, zero or has a
    null or non-finite element. Vectors of different dimensions are never linked. Repeated rows
    count as duplicates of each other. Identical vectors are deduplicated before comparison.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1.")
    is_valid = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> abs(x) < double('inf'))"""
    content_hash = f"if({is_valid}, unhex(sha2(to_json(struct(label, embedding)), 256)), NULL) AS content"
    hashed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "label", "embedding", content_hash
    )
    nodes = materialize_as_table(
        hashed.filter(is_valid)
        .groupBy("content", "label", size("embedding").alias("length"))
        .agg(
            *map(
                expr, ["min(vec_id) node", "count(*) copies", "first(embedding) vector"]
            )
        )
    )

    tile_links = _link_within_blocks(
        nodes, partial(_Subspaces, min_cosine, block_size, seed), cell_rows
    )
    edges = tile_links.filter("node <> root").selectExpr(
        "node AS source", "root AS target"
    )
    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    vertices = nodes.select("content", "node", "copies")
    components = with_component_min(vertices, edges, "node", "least").join(
        link_counts, "node", "left"
    )

    valid_rows = look_up(
        hashed.filter(is_valid).select("vec_id", "content"), components, "content"
    )
    invalid_rows = hashed.filter(f"({is_valid}) IS NOT TRUE").selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return (
        valid_rows.selectExpr("vec_id", "coalesce(links, 0) + copies - 1", "least")
        .union(invalid_rows)
        .toDF("vec_id", "n_links", "component_id")
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _link_within_blocks(
    nodes: DataFrame, subspaces_factory: partial, cell_rows: int
) -> DataFrame:
    """Return ``(node, root, links)`` for each tile in which a node has links.

    A scope groups vectors with the same label and dimension. Its grid is bisected ``cuts`` times.
    """
    limit_arrow_batch_size(nodes.sparkSession)
    num_splits = expr(f"int(ceil(log2(ceil(count(*) / {cell_rows})))) AS cuts")
    scopes = create_snapshot(
        nodes.groupBy("label", "length").agg(F.min("node").alias("scope"), num_splits)
    )
    scoped_nodes = look_up(nodes, scopes.for_join(), ["label", "length"])
    cache: dict[tuple[int, int], _Subspaces] = {}

    def get_subspaces(length: int, num_splits: int) -> _Subspaces:
        if (length, num_splits) not in cache:
            cache[length, num_splits] = subspaces_factory(length, num_splits)
        return cache[length, num_splits]

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack([batch["vector"].value_lengths(), batch["cuts"]])
            for shape in np.unique(shapes, axis=0).tolist():
                group = batch.filter((shapes == shape).all(axis=1))
                for start in range(0, len(group), _ROWS_PER_BATCH):
                    yield from get_subspaces(*shape).entries(
                        group.slice(start, _ROWS_PER_BATCH)
                    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return get_subspaces(len(tile["vector"][0]), tile["cuts"][0].as_py()).links(
            tile
        )

    entries = scoped_nodes.select(
        "scope", "cuts", "node", "copies", "vector"
    ).mapInArrow(assign_cells, _ENTRY_SCHEMA.format(dict(nodes.dtypes)["vector"]))
    tiles = assign_tiles(entries, _CELL_KEY, 2 * cell_rows).groupBy(*_CELL_KEY, "tile")
    return materialize_as_table(
        tiles.applyInArrow(link_tile, "node long, root long, links long")
    )


class _Subspaces:
    """The random rotation, subspace blocks and grid for vectors of a given dimension."""

    def __init__(
        self,
        min_cosine: float,
        block_size: int,
        seed: int,
        length: int,
        num_splits: int,
    ):
        self.min_cosine = min_cosine
        self.rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(length, length))
        )[0]
        self.blocks = np.array_split(np.arange(length), -(-length // block_size))
        max_sq_dist = 2 - 2 * min_cosine
        self.budgets = [
            max_sq_dist * len(block) / length + _ROUNDING_TOLERANCE
            for block in self.blocks
        ]

        # Bisect a block's axes round-robin, into quantile bins that random vectors fill evenly.
        num_axes = len(self.blocks[-1])
        normal = NormalDist(sigma=length**-0.5)
        bins_per_axis = [
            2 ** len(range(axis, num_splits, num_axes))
            for axis in range(min(num_axes, num_splits))
        ]
        self.walls = [
            np.array([-np.inf, *(normal.inv_cdf(i / n) for i in range(1, n)), np.inf])
            for n in bins_per_axis
        ]

    def entries(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Replicate each row to every grid cell within half the search radius, for each block."""
        _, _, rotated = self._read(batch["vector"])
        for block_id, block in enumerate(self.blocks):
            row_idx = np.arange(len(batch))
            cell_ids = np.zeros(len(batch), np.int64)
            budget = np.full(
                len(batch), self.budgets[block_id] / 4 + _ROUNDING_TOLERANCE
            )
            for axis, bin_edges in zip(block, self.walls):
                coords = rotated[row_idx, axis][:, None]
                remaining = (
                    budget[:, None]
                    - (coords - np.clip(coords, bin_edges[:-1], bin_edges[1:])) ** 2
                )
                entry_idx, bin_idx = np.nonzero(remaining >= 0)
                row_idx = row_idx[entry_idx]
                cell_ids = cell_ids[entry_idx] * len(bin_edges) + bin_idx
                budget = remaining[entry_idx, bin_idx]
            block_col = pa.array(np.full(len(row_idx), block_id, np.int32))
            cell_col = pa.array(cell_ids)
            yield batch.take(row_idx).append_column("block", block_col).append_column(
                "cell", cell_col
            )

    def links(self, tile: pa.Table) -> pa.Table:
        """Return the union-find root and link count of each node that has links in ``tile``."""
        vectors, sq_norms, rotated = self._read(tile["vector"].combine_chunks())
        nodes, copies, sides = (
            tile[name].to_numpy() for name in ("node", "copies", "side")
        )
        block_id = tile["block"][0].as_py()
        cell_id = tile["cell"][0].as_py()
        left_side = np.flatnonzero(sides <= 0)
        right_side = np.flatnonzero(sides >= 0)
        link_counts = np.zeros(len(tile), np.int64)
        union_find = UnionFind(len(tile))

        for start in range(0, len(left_side), _ROWS_PER_BATCH):
            left_idx = left_side[start : start + _ROWS_PER_BATCH]
            right_idx = right_side if sides[0] else right_side[start:]
            pair_mask = self._in_range(rotated, left_idx, right_idx, block_id)
            pair_mask = pair_mask if sides[0] else np.triu(pair_mask, 1)
            rows = pair_mask.any(axis=1)
            cols = pair_mask.any(axis=0)
            left_idx = left_idx[rows]
            right_idx = right_idx[cols]
            pair_mask = pair_mask[rows][:, cols]

            pair_mask &= self._midpoint_in(
                rotated, left_idx, right_idx, block_id, cell_id
            )
            for prev_block_id in range(block_id):
                pair_mask &= ~self._in_range(
                    rotated, left_idx, right_idx, prev_block_id
                )
            norm_products = np.sqrt(np.outer(sq_norms[left_idx], sq_norms[right_idx]))
            pair_mask &= (
                vectors[left_idx] @ vectors[right_idx].T / norm_products
                >= self.min_cosine
            )

            link_counts[left_idx] += pair_mask @ copies[right_idx]
            link_counts[right_idx] += copies[left_idx] @ pair_mask
            rows, cols = np.nonzero(pair_mask)
            union_find.link(left_idx[rows], right_idx[cols])

        result = pa.table(
            {"node": nodes, "root": nodes[union_find.roots()], "links": link_counts}
        )
        return result.filter(link_counts > 0)

    def _read(
        self, embeddings: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the vectors, their squared norms and their rotated unit vectors.

        Each vector is scaled by a power of two, which is exact and prevents overflow when squaring.
        """
        vectors = (
            embeddings.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(embeddings), -1)
        )
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        sq_norms = (vectors**2).sum(axis=1)
        return vectors, sq_norms, vectors / np.sqrt(sq_norms)[:, None] @ self.rotation

    def _in_range(
        self,
        rotated: np.ndarray,
        left_idx: np.ndarray,
        right_idx: np.ndarray,
        block_id: int,
    ) -> np.ndarray:
        left, right = (
            rotated[np.ix_(idx, self.blocks[block_id])] for idx in (left_idx, right_idx)
        )
        sq_norm_sums = np.add.outer((left**2).sum(axis=1), (right**2).sum(axis=1))
        return sq_norm_sums - 2 * left @ right.T <= self.budgets[block_id]

    def _midpoint_in(
        self,
        rotated: np.ndarray,
        left_idx: np.ndarray,
        right_idx: np.ndarray,
        block_id: int,
        cell_id: int,
    ) -> np.ndarray:
        in_cell = np.ones((len(left_idx), len(right_idx)), bool)
        for axis, bin_edges in reversed(list(zip(self.blocks[block_id], self.walls))):
            cell_id, bin_idx = divmod(cell_id, len(bin_edges))
            midpoints = (
                np.add.outer(rotated[left_idx, axis], rotated[right_idx, axis]) / 2
            )
            in_cell &= (bin_edges[bin_idx] <= midpoints) & (
                midpoints < bin_edges[bin_idx + 1]
            )
        return in_cell
