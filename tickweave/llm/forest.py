"""A random projection forest for maximum inner product search (MIPS).

Each tree level has a random direction, orthogonal to the others as far as the dimensionality allows, and each node
splits its vectors at their median projection. Vectors are augmented with one extra dimension that equalises their
norms, which reduces MIPS to nearest neighbour search (Bachrach et al., 2014).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """An array-backed random projection forest, where node n has children 2n and 2n + 1.

    ``directions`` is indexed by tree and level, and ``cuts`` holds the split thresholds by tree and node. Leaf ids are
    unique across the forest. ``radius`` is the maximum vector norm.
    """

    directions: np.ndarray
    cuts: np.ndarray
    radius: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, trees: int, depth: int, seed: int = 0
    ) -> "Forest":
        """Fit balanced trees that partition ``sample`` evenly across their leaves."""
        rng = np.random.default_rng(seed)
        dim = sample.shape[1] + 1
        block_size = min(depth, dim)
        blocks = np.linalg.qr(
            rng.normal(size=(trees, -(-depth // block_size), dim, block_size))
        ).Q
        directions = blocks.swapaxes(2, 3).reshape(trees, -1, dim)[:, :depth]
        forest = cls(directions, np.zeros((trees, 2**depth)), radius)
        augmented = forest._lift(sample)
        for tree_directions, thresholds in zip(directions, forest.cuts, strict=True):
            node = np.ones(len(sample), np.int64)
            for proj in tree_directions @ augmented.T:
                order = np.lexsort((proj, node))
                nodes, starts, sizes = np.unique(
                    node[order], return_index=True, return_counts=True
                )
                thresholds[nodes] = (
                    proj[order[starts + (sizes - 1) // 2]]
                    + proj[order[starts + sizes // 2]]
                ) / 2
                node = 2 * node + (proj > thresholds[node])
        return forest

    @property
    def leaves_per_tree(self) -> int:
        """The number of leaves in each tree."""
        return self.cuts.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in every tree."""
        trees, depth, _ = self.directions.shape
        augmented = self._lift(vectors)
        tree_ids = np.arange(trees)
        node = np.ones((len(vectors), trees), np.int64)
        for level in range(depth):
            node = 2 * node + (
                augmented @ self.directions[:, level].T > self.cuts[tree_ids, node]
            )
        return node + (tree_ids - 1) * self.leaves_per_tree

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order.

        The trees share one priority queue of unexplored branches. A branch's cost is the sum of squared margins at the
        ancestor splits where the query falls on the opposite side, a lower bound on its squared distance to the query.
        """
        projections = (
            self.directions[:, :, :-1] @ (query / np.linalg.norm(query))
        ).tolist()
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            for proj in projections[tree][node.bit_length() - 1 :]:
                margin = proj - self.cuts.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * self.leaves_per_tree

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )
