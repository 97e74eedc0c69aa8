"""A forest of random-projection trees over the unit vectors of one index shard."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

from invoicemill.llm import arrays

_TUNING_QUERIES = 100


@dataclass(frozen=True, eq=False)
class Forest:
    """Balanced trees in which each level splits its nodes in half along one random direction.

    Node n has children 2n and 2n + 1. `directions` is indexed by tree and level, `splits` by
    tree and node, and `members` holds each tree's point indices, ordered by leaf.
    """

    directions: np.ndarray
    splits: list[list[float]]
    members: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> "Forest":
        """Build a forest, splitting at the median until no leaf exceeds `leaf_size` points."""
        num_points, dimension = points.shape
        depth = ((num_points - 1) // leaf_size).bit_length()
        directions = np.random.default_rng(seed).normal(size=(trees, depth, dimension))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        splits = np.zeros((trees, 1 << depth))
        members = np.tile(np.arange(num_points, dtype=np.int32), (trees, 1))
        for tree in range(trees):
            for level, projections in enumerate(directions[tree] @ points.T):
                bounds = np.arange((2 << level) + 1) * num_points >> (level + 1)
                # Projections lie in [-1, 1], so these keys sort the points within each node.
                sort_keys = (
                    4 * arrays.get_parent_indices(np.diff(bounds[::2]))
                    + projections[members[tree]]
                )
                members[tree] = members[tree, np.argsort(sort_keys)]
                last_left = members[tree, bounds[1::2] - 1]
                first_right = members[tree, bounds[1::2]]
                splits[tree, 1 << level : 2 << level] = (
                    projections[last_left] + projections[first_right]
                ) / 2
        return cls(directions, splits.tolist(), members)

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the point indices of every leaf, in best-first order.

        All trees share one priority queue. A branch's cost is the sum of the squared distances
        from the query to the splitting hyperplanes that must be crossed to reach it.
        """
        (num_trees, num_points), depth = self.members.shape, self.directions.shape[1]
        projections = np.einsum("tld,d->tl", self.directions, query).tolist()
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            splits = self.splits[tree]
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - splits[node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            leaf = node - (1 << depth)
            yield self.members[
                tree, leaf * num_points >> depth : (leaf + 1) * num_points >> depth
            ]

    def candidates(
        self, query: np.ndarray, num_leaves: int, at_least: int
    ) -> np.ndarray:
        """Return point indices from the best `num_leaves` leaves, or more to reach `at_least` points."""
        leaf_iter = self.leaves(query)
        is_candidate = np.zeros(self.members.shape[1], bool)
        is_candidate[np.concatenate(list(islice(leaf_iter, num_leaves)))] = True
        while np.count_nonzero(is_candidate) < min(at_least, len(is_candidate)):
            is_candidate[next(leaf_iter)] = True
        return np.flatnonzero(is_candidate)

    def leaves_for_recall(
        self, points: np.ndarray, neighbours: int, recall: float
    ) -> int:
        """Estimate how many leaves to visit to reach `recall`, using sampled points as queries."""
        leaf_counts = []
        for query_index in np.unique(
            np.linspace(0, len(points) - 1, _TUNING_QUERIES).astype(int)
        ):
            similarities = points @ points[query_index]
            similarities[query_index] = -np.inf
            num_missing = min(neighbours, len(points) - 1)
            is_missing = np.zeros(len(points), bool)
            is_missing[np.argpartition(-similarities, num_missing)[:num_missing]] = True
            for num_visited, leaf in enumerate(self.leaves(points[query_index]), 1):
                if num_found := np.count_nonzero(is_missing[leaf]):
                    leaf_counts += [num_visited] * num_found
                    is_missing[leaf], num_missing = False, num_missing - num_found
                if not num_missing:
                    break
        return int(np.quantile(leaf_counts or [1], recall, method="higher"))
