"""Hamming-distance similarity join on 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into m segments arranged in a ring. If two fingerprints differ in at most d bits, there is a start
segment from which every chain of l consecutive segments has at most l * d / m differing bits. The shuffle key enforces
this for short chains, longer chains prune candidate pairs within a bucket, and the rest get the full Hamming check.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidroster.llm.lookups import broadcast_if_small, null_safe_join
from bidroster.llm.workers import Batches, map_arrow_partitions
from bidroster.operators.joins import repartition_by_keys
from bidroster.storage.scratch import materialize

_FINGERPRINT_BITS = 64
_MAX_KEYED_CHAIN_LENGTH = 5
# Approximate cost of shuffling and sorting one row, measured in comparisons.
_COMPARISONS_PER_ROW = 64
_MAX_SWEEP_CELL_SIZE = 256
_PAIR_BATCH_SIZE = 1 << 15
# The low bits of a cell id store the start segment of its chains.
_START_BITS = 0b11111

# Takes the XOR of each candidate pair and its chain's start segment, and returns the indices of the matching pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Ring:
    """A circular partition of the fingerprint bits into `max_distance` + 1 segments of nearly equal width."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < _FINGERPRINT_BITS // 2:
            raise ValueError(
                f"max_distance must be from 0 to {_FINGERPRINT_BITS // 2 - 1}"
            )

    @property
    def size(self) -> int:
        """The number of segments."""
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.max_distance // self.size

    def chain(self, start: int, length: int) -> int:
        """Return the bit mask covering `length` consecutive segments from `start`."""
        return sum(self._halves(start, length))

    def keys(self, length: int) -> list[tuple[int, int]]:
        """Return (start, mask) blocking keys. Pairs within budget on chains up to `length` match on at least one mask.

        The first segment of a chain must match exactly, and each further segment adds one to the budget. Each mask
        therefore excludes `length` - 1 half-segments, without exceeding the budget of any prefix of the chain.
        """
        return [
            (
                start,
                sum(
                    half_mask
                    for index, half_mask in enumerate(self._halves(start, length))
                    if index not in excluded
                ),
            )
            for excluded in combinations(range(2 * length), self.budget(length))
            if all(
                n_excluded <= self.budget(index // 2 + 1)
                for n_excluded, index in enumerate(excluded, 1)
            )
            for start in range(self.size)
        ]

    def cheapest_chain(self, n_fingerprints: int) -> int:
        """Return the lowest-cost keyed chain length. Longer means more keys but smaller buckets; recall is unaffected."""

        def estimate_cost(length: int) -> float:
            return sum(
                _COMPARISONS_PER_ROW + n_fingerprints / 2 ** mask.bit_count()
                for _, mask in self.keys(length)
            )

        return min(
            range(min(2, self.size), min(_MAX_KEYED_CHAIN_LENGTH, self.size) + 1),
            key=estimate_cost,
        )

    def _halves(self, start: int, length: int) -> list[int]:
        n_halves = 2 * self.size
        half_indices = (
            index % n_halves for index in range(2 * start, 2 * (start + length))
        )
        return [
            (1 << (index + 1) * _FINGERPRINT_BITS // n_halves)
            - (1 << index * _FINGERPRINT_BITS // n_halves)
            for index in half_indices
        ]


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    keyed_chain: int | None = None,
    block_rows: int = 4096,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of pairs within `max_distance` bits.

    `fingerprints` must be a materialized table of distinct `fingerprint` values. Each task reduces its matches to a
    spanning forest, so the edge count of a dense cluster is linear in its size. Buckets larger than `block_rows` are
    split into tiles and compared across tasks. Neither `block_rows` nor `keyed_chain` affects the components.
    """
    ring = Ring(max_distance)
    keyed_chain = keyed_chain or ring.cheapest_chain(fingerprints.count())
    starts, masks = zip(*ring.keys(keyed_chain), strict=True)
    signed_masks = F.lit(np.array(masks, np.uint64).view(np.int64))
    entries = fingerprints.select(
        "fingerprint", F.posexplode(signed_masks).alias("key", "mask")
    ).select(
        F.xxhash64("key", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
        F.get(F.lit(list(starts)), F.col("key")).alias("start"),
        "fingerprint",
    )
    cells = repartition_by_keys(
        _assign_cells(entries, block_rows), "cell"
    ).sortWithinPartitions("cell")
    return map_arrow_partitions(
        cells, partial(_link_cells, ring, keyed_chain), "a long, b long"
    ).distinct()


def _assign_cells(entries: DataFrame, block_rows: int) -> DataFrame:
    """Assign entries to a `cell` per bucket. Oversized buckets are split into blocks, with a cell per pair of blocks."""
    n_blocks = F.ceil(F.count("*") / block_rows).alias("blocks")
    oversized_buckets = materialize(
        entries.groupBy("bucket").agg(n_blocks).filter(F.col("blocks") > 1)
    )
    block_id = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other_block_ids = F.array_remove(
        F.sequence(F.lit(0), F.col("blocks") - 1), block_id
    )
    tiled_entries = null_safe_join(
        entries, broadcast_if_small(oversized_buckets), ["bucket"]
    ).withColumn("other", F.explode_outer(other_block_ids))
    cell_hash = F.xxhash64(
        "bucket", F.least(block_id, "other"), F.greatest(block_id, "other")
    ).bitwiseAND(~_START_BITS)
    return tiled_entries.select(
        (cell_hash + F.col("start")).alias("cell"), "fingerprint"
    )


def _link_cells(ring: Ring, keyed_chain: int, batches: Batches) -> Batches:
    """Link each fingerprint to the smallest one in its connected component, within each batch of complete cells."""
    pair_filter = _build_chain_filter(ring, keyed_chain)
    for cell_ids, fingerprints in _rebatch_by_cell(batches):
        bits = fingerprints.view(np.uint64)
        chain_starts = cell_ids & _START_BITS
        _, offsets, sizes = np.unique(cell_ids, return_index=True, return_counts=True)
        is_large = sizes > _MAX_SWEEP_CELL_SIZE
        edge_iterables = [
            _sweep_small_cells(
                bits,
                chain_starts,
                np.repeat(np.where(is_large, 0, offsets + sizes), sizes),
                pair_filter,
            )
        ]
        for offset, size in zip(offsets[is_large], sizes[is_large], strict=True):
            edge_iterables.append(
                [
                    _flood_fill_cell(
                        bits,
                        chain_starts[offset],
                        np.arange(offset, offset + size),
                        pair_filter,
                    )
                ]
            )

        unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(unique_fingerprints))
        for edge_batches in edge_iterables:
            for left_rows, right_rows in edge_batches:
                roots = _union_trees(roots, node_ids[left_rows], node_ids[right_rows])
        non_root_nodes = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "a": unique_fingerprints[roots[non_root_nodes]],
                "b": unique_fingerprints[non_root_nodes],
            }
        )


def _build_chain_filter(ring: Ring, keyed_chain: int) -> PairPredicate:
    """Build a filter that prunes pairs on progressively longer chains, then checks the full Hamming distance."""
    chains = [
        (
            np.array(
                [ring.chain(start, length) for start in range(ring.size)], np.uint64
            ),
            ring.budget(length),
        )
        for length in range(keyed_chain, ring.size)
    ]

    def filter_pairs(xor_bits: np.ndarray, chain_starts: np.ndarray) -> np.ndarray:
        pair_indices = np.arange(len(xor_bits))
        chain_starts = np.broadcast_to(chain_starts, xor_bits.shape)
        for masks, budget in chains:
            within_budget = np.flatnonzero(
                np.bitwise_count(xor_bits & masks[chain_starts]) <= budget
            )
            pair_indices = pair_indices[within_budget]
            xor_bits = xor_bits[within_budget]
            chain_starts = chain_starts[within_budget]
        return pair_indices[np.bitwise_count(xor_bits) <= ring.max_distance]

    return filter_pairs


def _sweep_small_cells(
    bits: np.ndarray,
    chain_starts: np.ndarray,
    cell_ends: np.ndarray,
    pair_filter: PairPredicate,
) -> Iterator[tuple]:
    """Yield matching pairs for all small cells at once, comparing rows of the same cell at offsets 1, 2, and so on."""
    rows, offset = np.arange(len(bits)), 1
    while (rows := rows[rows + offset < cell_ends[rows]]).size:
        matched_rows = rows[
            pair_filter(bits[rows] ^ bits[rows + offset], chain_starts[rows])
        ]
        yield matched_rows, matched_rows + offset
        offset += 1


def _flood_fill_cell(
    bits: np.ndarray,
    chain_start: np.ndarray,
    rows: np.ndarray,
    pair_filter: PairPredicate,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows of one large cell and the first row of each one's connected component, using breadth-first search.

    Only unvisited rows are candidates, so denser clusters need fewer comparisons.
    """
    cell_bits = bits[rows]
    component_roots = rows.copy()
    unvisited = np.arange(len(rows))
    while unvisited.size:
        frontier, unvisited = unvisited[:1], unvisited[1:]
        while frontier.size and unvisited.size:
            queries, frontier = np.split(
                frontier, [_PAIR_BATCH_SIZE // len(unvisited) + 1]
            )
            if (
                matches := pair_filter(
                    (cell_bits[queries, None] ^ cell_bits[unvisited]).ravel(),
                    chain_start,
                )
            ).size:
                neighbors = np.unique(matches % len(unvisited))
                component_roots[unvisited[neighbors]] = component_roots[queries[0]]
                frontier = np.append(frontier, unvisited[neighbors])
                unvisited = np.delete(unvisited, neighbors)
    return rows, component_roots


def _rebatch_by_cell(batches: Batches) -> Iterator[np.ndarray]:
    """Yield the columns of batches sorted by cell, regrouped so that no cell spans two batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        columns = np.hstack(
            [pending, np.stack([column.to_numpy() for column in batch.columns])]
        )
        complete, pending = np.hsplit(
            columns, [np.searchsorted(columns[0], columns[0, -1])]
        )
        yield complete
    yield pending


def _union_trees(
    roots: np.ndarray, left_nodes: np.ndarray, right_nodes: np.ndarray
) -> np.ndarray:
    """Merge each pair of nodes with vectorized union-find. `roots` is fully path-compressed on input and output."""
    while (is_disjoint := roots[left_nodes] != roots[right_nodes]).any():
        left_nodes = roots[left_nodes[is_disjoint]]
        right_nodes = roots[right_nodes[is_disjoint]]
        np.minimum.at(
            roots,
            np.maximum(left_nodes, right_nodes),
            np.minimum(left_nodes, right_nodes),
        )
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
