"""A geometric near-neighbour access tree (Brin, "Near Neighbor Search in Large Metric Spaces", 1995).

Each node has several split points, and every point is assigned to the subtree of the nearest one. The node stores the
minimum and maximum distance from each split point to each subtree. By the triangle inequality, a query's distance to
one split point bounds its distance to every subtree, so subtrees outside the query annulus can be pruned.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

# Number of candidates sampled per split point; the most widely separated ones are selected.
_CANDIDATES_PER_SPLIT = 3


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from every row of `left` to every row of `right`."""
    squared = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared, 0))


@dataclass(frozen=True)
class Node:
    """An internal node. `low[i, j]` and `high[i, j]` bound the distances from split point `i` to subtree `j`."""

    splits: np.ndarray
    children: range
    low: np.ndarray
    high: np.ndarray


@dataclass(frozen=True)
class Tree:
    """A GNAT stored as internal nodes keyed by id. The root has id 0, and any id missing from `nodes` is a leaf."""

    nodes: dict[int, Node]

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: float, fanout: int) -> "Tree":
        """Build a tree by partitioning until each leaf has at most `leaf_size` points, or only identical ones.

        Distance ranges start empty. Populate them by calling `insert` on `points` or the data they were sampled from.
        """
        nodes, stack, next_id = {}, [(0, points)], 1
        while stack:
            node_id, node_points = stack.pop()
            if len(node_points) <= leaf_size:
                continue
            splits = _select_split_points(
                node_points, min(fanout, int(np.ceil(len(node_points) / leaf_size)))
            )
            nearest = pairwise_distances(node_points, splits).argmin(axis=1)
            if nearest.min() < nearest.max():
                children, empty_bounds = range(next_id, next_id + len(splits)), np.full(
                    (len(splits),) * 2, np.inf
                )
                nodes[node_id], next_id = (
                    Node(splits, children, empty_bounds, -empty_bounds),
                    children.stop,
                )
                stack += [
                    (child, node_points[nearest == index])
                    for index, child in enumerate(children)
                ]
        return cls(nodes)

    def insert(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id, expanding the distance ranges along its path to include it."""
        leaf_ids = np.zeros(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node_id, rows = stack.pop()
            if node_id not in self.nodes:
                leaf_ids[rows] = node_id
                continue
            node = self.nodes[node_id]
            distances = pairwise_distances(points[rows], node.splits)
            nearest = distances.argmin(axis=1)
            for index in np.unique(nearest):
                mask = nearest == index
                node.low[:, index] = np.minimum(
                    node.low[:, index], distances[mask].min(axis=0)
                )
                node.high[:, index] = np.maximum(
                    node.high[:, index], distances[mask].max(axis=0)
                )
                stack.append((node.children[index], rows[mask]))
        return leaf_ids

    def search(
        self,
        queries: np.ndarray,
        annuli: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate leaf id with the indices of the queries whose annulus may contain one of its points.

        `annuli` returns the inner and outer radii for the given query indices. It is called for every subtree, so
        callers can prune more by tightening the radii as they find matches.
        """
        stack = [
            (
                0,
                np.arange(len(queries)),
                np.zeros(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while stack:
            node_id, rows, min_dist, max_dist = stack.pop()
            inner, outer = annuli(rows)
            rows = rows[(min_dist <= outer) & (max_dist >= inner)]
            if len(rows) and node_id not in self.nodes:
                yield node_id, rows
            elif len(rows):
                node = self.nodes[node_id]
                distances = pairwise_distances(queries[rows], node.splits)[:, :, None]
                min_dist = np.maximum(distances - node.high, node.low - distances).max(
                    axis=1
                )
                max_dist = (distances + node.high).min(axis=1)
                stack += [
                    (child, rows, min_dist[:, j], max_dist[:, j])
                    for j, child in enumerate(node.children)
                ]


def _select_split_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` distinct points by farthest-first traversal of a uniform random sample."""
    unique_indices = np.unique(
        points @ np.sqrt(np.arange(2, points.shape[1] + 2)), return_index=True
    )[1]
    candidates = points[
        np.random.default_rng(0).permutation(unique_indices)[
            : _CANDIDATES_PER_SPLIT * count
        ]
    ]
    distances = pairwise_distances(candidates, candidates)
    selected = [0]
    while len(selected) < min(count, len(candidates)):
        selected.append(distances[selected].min(axis=0).argmax())
    return candidates[selected]
