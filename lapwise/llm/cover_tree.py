"""In-memory lower levels of a cover tree over one cell's unit vectors, and dual-tree traversal of two such trees."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lapwise.llm.arrays import ranges, run_bounds, iter_run_slices

# Safety margin for distance bounds. It exceeds the rounding error of a distance derived from a cosine similarity.
MARGIN = 1e-6
# Nodes with at most this many points get one child per point.
_MAX_LEAF_POINTS = 8
_BLOCK_SIZE = 128


def chord_distance(cosine: float) -> float:
    """Return the Euclidean distance between two unit vectors with the given cosine similarity."""
    return math.sqrt(2 - 2 * cosine)


class CoverTree(NamedTuple):
    """Array-backed cover tree, rooted at node 0.

    Node ``i`` covers ``size[i]`` points starting at ``start[i]``, all within ``radius[i]`` of the first. That point is
    the centre of both the node and its first child. A child has at most half its parent's radius, and sibling centres
    are further apart than that.
    """

    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of ``nodes``. A leaf (zero radius) is returned as its own child."""
        counts = self.first_child[nodes + 1] - self.first_child[nodes]
        return ranges(
            np.where(counts > 0, self.first_child[nodes], nodes), counts.clip(1)
        )


def build_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree and return it with the permutation that puts ``points`` in tree order."""
    order = np.arange(len(points))
    start = [0]
    size = [len(points)]
    radius = []
    first_child = []
    while (node := len(radius)) < len(start):
        first_child.append(len(start))
        members = order[start[node] : start[node] + size[node]]
        offsets = points[members] - points[members[0]]
        radius.append(np.linalg.norm(offsets, axis=1).max() if size[node] > 1 else 0.0)
        if radius[node] > 0:
            split_into_leaves = size[node] <= _MAX_LEAF_POINTS or radius[node] < MARGIN
            centre = (
                np.arange(size[node])
                if split_into_leaves
                else _build_greedy_net(offsets, radius[node] / 2)
            )
            by_centre = np.argsort(centre, kind="stable")
            members[:] = members[by_centre]
            bounds = run_bounds(centre[by_centre])
            start += (start[node] + bounds[:-1]).tolist()
            size += np.diff(bounds).tolist()
    return (
        CoverTree(*map(np.array, (start, size, radius, [*first_child, len(start)]))),
        order,
    )


def find_linked_node_pairs(
    left: CoverTree,
    left_points: np.ndarray,
    right: CoverTree,
    right_points: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs in which every left-right point pair has a cosine similarity of at least ``threshold``.

    Each matching point pair is covered by exactly one node pair. A node pair is pruned if its bounding balls rule out
    any match, yielded if they guarantee that all points match, and otherwise expanded into pairs of children.
    """
    max_distance = chord_distance(threshold)
    stack = [(np.array([0]), np.array([0]))]
    while stack:
        queries, references = stack.pop()
        queries = left.children(queries)
        references = right.children(references)
        centres = right_points[right.start[references]]
        for offset in range(0, len(queries), _BLOCK_SIZE):
            block = queries[offset : offset + _BLOCK_SIZE]
            cosines = left_points[left.start[block]] @ centres.T
            search_radius = (
                left.radius[block].max()
                + right.radius[references]
                + max_distance
                + MARGIN
            )
            i, j = np.divmod(
                np.flatnonzero(cosines >= 1 - search_radius**2 / 2), len(references)
            )
            a, b, cosine = block[i], references[j], cosines[i, j]
            distance = np.sqrt((2 - 2 * cosine).clip(0))
            radii = left.radius[a] + right.radius[b]
            is_linked = np.where(
                radii == 0,
                cosine >= threshold,
                distance + radii < max_distance - MARGIN,
            )
            yield a[is_linked], b[is_linked]
            is_candidate = (
                (radii > 0) & ~is_linked & (distance - radii < max_distance + MARGIN)
            )
            a, b = a[is_candidate], b[is_candidate]
            stack += [(a[run][:1], b[run]) for run in iter_run_slices(a)]


def _build_greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Make each point a centre unless an earlier centre lies within ``radius``, and return every point's centre."""
    squared_norms = (points**2).sum(axis=1)

    def is_within_radius(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        products = points[rows] @ points[columns].T
        products -= (squared_norms[columns] - radius**2) / 2
        return products >= squared_norms[rows, None] / 2

    assignments = np.empty(len(points), np.int64)
    unassigned = np.arange(len(points))
    while len(unassigned):
        candidates = unassigned[:_BLOCK_SIZE]
        earlier_neighbours = np.tril(is_within_radius(candidates, candidates), -1)
        is_centre = np.ones(len(candidates), bool)
        for row in np.flatnonzero(earlier_neighbours.any(axis=1)):
            is_centre[row] = not (earlier_neighbours[row] & is_centre).any()
        coverage = is_within_radius(unassigned, candidates[is_centre])
        is_covered = coverage.any(axis=1)
        assignments[unassigned[is_covered]] = candidates[is_centre][
            coverage[is_covered].argmax(axis=1)
        ]
        unassigned = unassigned[~is_covered]
    return assignments
