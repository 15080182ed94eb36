"""Task-level steps of a k-means iteration, each run on a block of listeners or a shard of tags.

A segment (cluster) sum is the sum of its members' profile vectors. These sums are never
materialized: distances are derived from each listener's dot ``products`` with them, which are
updated incrementally from deltas.

Record values are dicts, which Spark merges by key. A block holds profile vectors. Its assignment
state (``places``) holds each listener's current ``segment``, previous segment (``before``) and
``products``. An update is keyed by the id of the sending block or shard and holds deltas by cell,
where a cell id encodes a tag's feature index (slot) and a segment.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KeyedRecord = tuple[int, dict]

# Smaller differences between squared distances are treated as floating-point error.
DISTANCE_TOLERANCE = 1e-9

_CELLS_PER_SLOT = 1 << 20


def packed(number: int, listeners: Iterable[tuple]) -> Iterator[KeyedRecord]:
    """Pack ``(user_id, tagged_plays, slots, weights)`` rows into a block with id ``number``."""
    records = [
        (ids, np.array(slots), np.array(weights)) for *ids, slots, weights in listeners
    ]
    if records:
        ids, slots, weights = zip(*records)
        unique_slots, columns = np.unique(np.concatenate(slots), return_inverse=True)
        block = {
            "listeners": np.array(ids, np.int64),
            "lengths": np.array([len(listener_slots) for listener_slots in slots]),
            "slots": unique_slots,
            "columns": columns.astype(np.int32),
            "weights": np.concatenate(weights),
        }
        yield number, block


def tags_by_shard(keyed: KeyedRecord, shards: int) -> Iterator[KeyedRecord]:
    """Emit the slots that a block uses, keyed by the shard that owns them."""
    block_id, block = keyed
    for shard_id, indices in _group_by_shard(block["slots"], shards):
        yield shard_id, {block_id: block["slots"][indices]}


def routes(slots_by_block: dict) -> dict:
    """Wrap the merged output of :func:`tags_by_shard` as a shard's routing table."""
    return {"routes": slots_by_block}


def first_places(block: dict, segments: int) -> dict:
    """Return the initial assignments: every listener in segment 0, with no previous segment (-1)."""
    initial = np.zeros(len(block["listeners"]), np.int32)
    return {
        "segment": initial,
        "before": initial - 1,
        "products": np.zeros((len(initial), segments)),
    }


def changes_by_shard(keyed: KeyedRecord, shards: int) -> Iterator[KeyedRecord]:
    """Emit the segment sum deltas caused by a block's reassigned listeners, keyed by shard."""
    block_id, block = keyed
    moved = block["segment"] != block["before"]
    entry_mask = np.repeat(moved, block["lengths"])
    lengths = block["lengths"][moved]
    cell_offsets = block["slots"][block["columns"][entry_mask]] * _CELLS_PER_SLOT
    weights = block["weights"][entry_mask]
    new_segments, old_segments = (
        np.repeat(block[name][moved], lengths) for name in ("segment", "before")
    )
    removals = (cell_offsets + old_segments)[old_segments >= 0], -weights[
        old_segments >= 0
    ]
    cells, deltas = _sum_updates([(cell_offsets + new_segments, weights), removals])
    for shard_id, indices in _group_by_shard(cells // _CELLS_PER_SLOT, shards):
        yield shard_id, {block_id: (cells[indices], deltas[indices])}


def changes_by_block(keyed: KeyedRecord) -> Iterator[KeyedRecord]:
    """Sum the deltas received by a shard and route each to the blocks that use its tag."""
    shard_id, shard = keyed
    if updates := _get_ordered_updates(shard):
        cells, deltas = _sum_updates(updates)
        for block_id, slots in shard["routes"].items():
            if (mask := np.isin(cells // _CELLS_PER_SLOT, slots)).any():
                yield block_id, {shard_id: (cells[mask], deltas[mask])}


def updated(block: dict) -> dict:
    """Return the assignments with the block's received deltas applied to the dot products."""
    products = block["products"].copy()
    delta_matrix = np.zeros((products.shape[1], len(block["slots"])))
    for cells, deltas in _get_ordered_updates(block):
        slots, segments = np.divmod(cells, _CELLS_PER_SLOT)
        delta_matrix[segments, np.searchsorted(block["slots"], slots)] = deltas
    row_offsets = np.cumsum(block["lengths"]) - block["lengths"]
    for segment in np.flatnonzero(delta_matrix.any(axis=1)):
        terms = delta_matrix[segment].take(block["columns"]) * block["weights"]
        products[:, segment] += np.add.reduceat(terms, row_offsets)
    return {"segment": block["segment"], "products": products}


def squares(places: dict) -> np.ndarray:
    """Return a block's contribution to the squared norm of each segment sum.

    The contribution is the total of the members' dot products with that sum.
    """
    segment = places["segment"]
    products = places["products"]
    return np.bincount(
        segment, products[np.arange(len(segment)), segment], products.shape[1]
    )


def nearest(places: dict, sizes: list[int], squares: np.ndarray) -> dict:
    """Assign each listener to the nearest centroid and record the squared ``distance``."""
    previous = places["segment"]
    member_counts = np.maximum(sizes, 1)
    distances = (
        1
        - 2 * places["products"] / member_counts
        + squares / member_counts / member_counts
    )
    distances[:, np.equal(sizes, 0)] = np.inf
    min_distance = distances.min(axis=1)
    should_move = (
        distances[np.arange(len(previous)), previous]
        > min_distance + DISTANCE_TOLERANCE
    )
    segment = np.where(should_move, distances.argmin(axis=1), previous).astype(np.int32)
    return places | {"segment": segment, "before": previous, "distance": min_distance}


def with_member(block: dict, user_id: int, segment: int) -> dict:
    """Return the assignments with listener ``user_id`` reassigned to ``segment``."""
    assignments = np.where(
        block["listeners"][:, 0] == user_id, segment, block["segment"]
    )
    return {
        "segment": assignments,
        "before": block["before"],
        "products": block["products"],
    }


def tally(places: dict) -> np.ndarray:
    """Return the size of each segment, followed by the number of reassigned listeners."""
    sizes = np.bincount(places["segment"], minlength=places["products"].shape[1])
    return np.append(sizes, np.count_nonzero(places["segment"] != places["before"]))


def rows(block: dict) -> Iterator[tuple]:
    """Return ``(user_id, tagged_plays, segment, distance)`` for each listener."""
    columns = *block["listeners"].T, block["segment"], block["distance"]
    return zip(*(column.tolist() for column in columns))


def _get_ordered_updates(state: dict) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return updates sorted by sender id, so floating-point sums are deterministic on task retry."""
    return [
        state[sender_id]
        for sender_id in sorted(key for key in state if isinstance(key, int))
    ]


def _sum_updates(
    updates: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    cells, deltas = map(np.concatenate, zip(*updates))
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse, deltas)


def _group_by_shard(slots: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Group ``slots`` by owning shard and return ``(shard_id, indices)`` pairs."""
    order = np.argsort(slots % shards, kind="stable")
    shard_ids, offsets = np.unique(slots[order] % shards, return_index=True)
    return zip(shard_ids.tolist(), np.split(order, offsets[1:]))
