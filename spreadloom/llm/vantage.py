"""Exact Hamming-distance range search over 64-bit fingerprints using vantage-point trees.

Each node partitions points by a radius around its vantage point. By the triangle inequality, a point at distance
``k`` from the other partition differs from every point there in at least ``k`` bits. Over all 64 bits, distances
concentrate near the radius and few branches could be pruned, so each level uses a disjoint subset of the bits. The
lower bounds along a path are then additive, and a branch is pruned once their sum exceeds the search distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spreadloom.llm.frames import collect_bounded_sample
from spreadloom.llm.words import concat_ranges, prefix_sums

_BIT_POSITIONS = np.arange(64)
_LEAF_SIZE = 24
# Caps the tree size at 9 MB so that it can be broadcast.
_MAX_DEPTH = 20
_QUERY_BATCH_SIZE = 1024
_COMPARISON_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class VantageTree:
    """Array-backed vantage-point tree with one bit mask per level.

    Node 1 is the root. The children of node ``n`` are ``2n`` (inside its radius) and ``2n + 1`` (outside).
    """

    masks: list[np.uint64]
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, bits: np.ndarray, n_leaves: float) -> VantageTree:
        """Build a tree, choosing for each node a vantage point from its points and the most balanced split radius."""
        depth = min(math.ceil(math.log2(max(n_leaves, 1))), len(bits), _MAX_DEPTH)
        tree = cls([], np.zeros(1 << depth, np.uint64), np.zeros(1 << depth, np.int8))
        nodes = np.ones(len(points), np.int64)
        for level in range(depth):
            level_bits = bits[level::depth].tolist()
            tree.masks.append(np.uint64(sum(1 << bit for bit in level_bits)))
            nonempty_nodes, first_indices, node_indices = np.unique(
                nodes, return_index=True, return_inverse=True
            )
            tree.vantages[nonempty_nodes] = points[first_indices]
            distances = np.bitwise_count(
                (points ^ tree.vantages[nodes]) & tree.masks[-1]
            )
            n_bins = len(level_bits) + 1
            counts = np.bincount(
                node_indices * n_bins + distances,
                minlength=len(nonempty_nodes) * n_bins,
            )
            counts = counts.reshape(-1, n_bins).cumsum(axis=1)
            tree.radii[1 << level : 2 << level] = (len(level_bits) - 1) // 2
            tree.radii[nonempty_nodes] = np.abs(2 * counts - counts[:, -1:]).argmin(
                axis=1
            )
            nodes = 2 * nodes + (distances > tree.radii[nodes])
        return tree

    def reach(
        self, points: np.ndarray, max_distance: int, mutual: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find every leaf that may contain a neighbour of each point.

        Return parallel arrays of point indices, leaves, and flags marking each point's primary leaf (the one it
        belongs to). Set ``mutual`` if the neighbours are also queried: each pair is then searched only from the
        point that is inside the radius where their paths diverge.
        """
        indices = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        lower_bounds = np.zeros(len(points), np.int16)
        for mask in self.masks:
            margins = (
                np.bitwise_count((points[indices] ^ self.vantages[nodes]) & mask)
                - self.radii[nodes]
            )
            is_outside = margins > 0
            sibling_bounds = lower_bounds + np.where(is_outside, margins, 1 - margins)
            visit_sibling = sibling_bounds <= max_distance
            if mutual:
                visit_sibling &= (lower_bounds > 0) | ~is_outside
            nodes = 2 * nodes + is_outside
            indices = np.concatenate([indices, indices[visit_sibling]])
            nodes = np.concatenate([nodes, nodes[visit_sibling] ^ 1])
            lower_bounds = np.concatenate([lower_bounds, sibling_bounds[visit_sibling]])
        return indices, nodes - len(self.radii), lower_bounds == 0


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int = 2048,
    sample_size: int = 100_000,
) -> DataFrame:
    """Return edges (``one``, ``other``) between the distinct values of ``fingerprint``.

    The edges produce the same connected components as all pairs within ``max_distance`` would.

    Each leaf of a small forest is a shard. A fingerprint has one primary leaf per tree and is replicated to other
    leaves within its search radius. The trees are fitted on at most ``sample_size`` fingerprints, which affects only
    shard balance. Each shard emits fewer edges than it has fingerprints, even for dense clusters.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("the distance must be from 0 to 15 bits")
    points_df = fingerprints.select("fingerprint")
    sample = _fingerprints_as_uint64(collect_bounded_sample(points_df, sample_size))
    n_shards = points_df.count() / shard_size
    forest = [
        (VantageTree.fit(sample, bits, n_shards), search_radius)
        for bits, search_radius in _partition_bits(max_distance)
    ]
    broadcast_forest = points_df.sparkSession.sparkContext.broadcast(
        [(vars(tree), search_radius) for tree, search_radius in forest]
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_index, (tree_fields, search_radius) in enumerate(
                broadcast_forest.value
            ):
                indices, leaves, is_primary = VantageTree(**tree_fields).reach(
                    _fingerprints_as_uint64(batch), search_radius, mutual=True
                )
                columns = [
                    tree_index << _MAX_DEPTH | leaves,
                    batch["fingerprint"].take(indices),
                    is_primary,
                ]
                yield pa.record_batch(columns, ["shard", "fingerprint", "at_home"])

    def find_edges(shard: pa.Table) -> pa.Table:
        is_primary = shard["at_home"].to_numpy()
        src, dst = _find_shard_edges(
            np.sort(_fingerprints_as_uint64(shard)[is_primary]),
            np.sort(_fingerprints_as_uint64(shard)[~is_primary]),
            max_distance,
        )
        return pa.table({"one": src.view(np.int64), "other": dst.view(np.int64)})

    sharded_df = points_df.mapInArrow(
        assign_shards, "shard long, fingerprint long, at_home boolean"
    )
    return sharded_df.groupBy("shard").applyInArrow(find_edges, "one long, other long")


def _partition_bits(max_distance: int) -> list[tuple[np.ndarray, int]]:
    """Partition the bit positions across trees, and return each tree's bits and search radius (0 or 1).

    By the pigeonhole principle, a pair that no tree matches differs in at least ``max_distance + 1`` bits. Such a
    small radius replicates a fingerprint to at most one shard per level, compared with hundreds for a single tree.
    """
    blocks = np.array_split(_BIT_POSITIONS, max_distance + 1)
    return [
        (np.concatenate(blocks[i : i + 2]), len(blocks[i : i + 2]) - 1)
        for i in range(0, len(blocks), 2)
    ]


def _fingerprints_as_uint64(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _find_shard_edges(
    primaries: np.ndarray, replicas: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Query all points against a tree of the primaries, and return edges from component members to their root."""
    tree = VantageTree.fit(primaries, _BIT_POSITIONS, len(primaries) / _LEAF_SIZE)
    primary_leaves = tree.reach(primaries, 0, mutual=False)[1]
    leaf_sizes = np.bincount(primary_leaves, minlength=len(tree.radii))
    leaf_offsets = prefix_sums(leaf_sizes)
    points = np.concatenate(
        [primaries[np.argsort(primary_leaves, kind="stable")], replicas]
    )
    parents = np.arange(len(points))
    for start, stop, mutual in (
        (0, len(primaries), True),
        (len(primaries), len(points), False),
    ):
        for offset in range(start, stop, _QUERY_BATCH_SIZE):
            indices, leaves, _ = tree.reach(
                points[offset : min(offset + _QUERY_BATCH_SIZE, stop)],
                max_distance,
                mutual,
            )
            split_indices = (
                np.flatnonzero(
                    np.diff(np.cumsum(leaf_sizes[leaves]) // _COMPARISON_BATCH_SIZE)
                )
                + 1
            )
            for query_indices, query_leaves in zip(
                np.split(offset + indices, split_indices),
                np.split(leaves, split_indices),
            ):
                src = np.repeat(query_indices, leaf_sizes[query_leaves])
                dst = concat_ranges(
                    leaf_offsets[query_leaves], leaf_sizes[query_leaves]
                )
                is_match = np.bitwise_count(points[src] ^ points[dst]) <= max_distance
                _union(parents, src[is_match], dst[is_match])
    non_roots = np.flatnonzero(parents != np.arange(len(points)))
    return points[non_roots], points[_find(parents, non_roots)]


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots


def _union(parents: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    while len(src):
        src = _find(parents, src)
        dst = _find(parents, dst)
        is_disjoint = src != dst
        src, dst = np.maximum(src, dst)[is_disjoint], np.minimum(src, dst)[is_disjoint]
        np.minimum.at(parents, src, dst)
