"""Shared helpers for similarity joins: bounded comparison tiles and connected components."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count

from playledger.operators.graphs import connected_components
from playledger.operators.joins import look_up
from playledger.session import materialize_as_table, create_snapshot

_LINKS_PER_BATCH = 1 << 20


def assign_tiles(
    entries: DataFrame, bucket_cols: Sequence[str], rows_per_part: int
) -> DataFrame:
    """Add ``tile`` and ``side`` so that each pair in a bucket is compared in exactly one tile.

    Oversized buckets are hash-partitioned by ``node`` into parts of about ``rows_per_part`` rows,
    and each pair of parts forms a tile. Within a tile, side 0 is compared with itself and side -1
    with side 1.
    """
    num_parts = ceil(count("*") / rows_per_part).alias("parts")
    oversized_buckets = create_snapshot(
        entries.groupBy(*bucket_cols).agg(num_parts).filter("parts > 1")
    )
    return (
        look_up(entries, oversized_buckets.for_join(), bucket_cols)
        .fillna({"parts": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(node), parts) AS part",
            "explode(sequence(0, parts - 1))",
        )
        .selectExpr(
            *entries.columns,
            "least(part, col) * parts + greatest(part, col) AS tile",
            "tinyint(sign(part - col)) AS side",
        )
    )


class UnionFind:
    """Batched union-find that reduces the edges among ``size`` rows to one row-to-root edge each."""

    def __init__(self, size: int):
        self._roots = np.arange(size)
        self._waiting: list[np.ndarray] = []
        self._count = 0

    def link(self, sources: np.ndarray, targets: np.ndarray) -> None:
        self._waiting.append(np.stack([sources, targets]))
        self._count += len(sources)
        if self._count > _LINKS_PER_BATCH:
            self.roots()

    def roots(self) -> np.ndarray:
        """Merge pending edges and return the smallest row index in each row's component."""
        edges = np.concatenate([np.empty((2, 0), int), *self._waiting], axis=1)
        self._waiting, self._count = [], 0
        while edges.size:
            edges = self._roots[edges]
            edges = edges[:, edges[0] != edges[1]]
            np.minimum.at(self._roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
        return self._roots


def with_component_min(
    nodes: DataFrame, edges: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum ``value_col`` in each ``node``'s connected component.

    ``edges`` has the columns ``(source, target)``.
    """
    components = connected_components(nodes.select("node"), edges)
    members = materialize_as_table(nodes.join(components, "node"))
    component_mins = members.groupBy("component").agg(
        F.min(value_col).alias(output_col)
    )
    return look_up(members, component_mins, "component").drop("component")
