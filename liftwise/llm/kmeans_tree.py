"""Hierarchical k-means tree over unit vectors with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROOT = 0
_LLOYD_PASSES = 10


def _split(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Run spherical k-means and return the non-empty clusters' centres and each point's label."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_LLOYD_PASSES):
        labels = (points @ centres.T).argmax(axis=1)
        sums = (labels == np.arange(k)[:, None]) @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centres, where=norms > 0)
    non_empty, labels = np.unique(
        (points @ centres.T).argmax(axis=1), return_inverse=True
    )
    return centres[non_empty], labels


@dataclass(frozen=True)
class KMeansTree:
    """Centres and children indexed by node id. Leaves with nearby ids tend to be close in space."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, points: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> "KMeansTree":
        """Split nodes until each has at most `leaf_size` points or only identical points."""
        rng = np.random.default_rng(seed)
        centres = [np.zeros(points.shape[1])]
        children = [range(0)]
        stack = [(_ROOT, points)]
        while stack:
            node, members = stack.pop()
            num_clusters = min(branching, math.ceil(len(members) / leaf_size))
            if num_clusters < 2:
                continue
            child_centres, labels = _split(members, num_clusters, rng)
            if len(child_centres) > 1:
                children[node] = range(len(centres), len(centres) + len(child_centres))
                centres.extend(child_centres)
                children.extend([range(0)] * len(child_centres))
                stack += [
                    (child, members[labels == k])
                    for k, child in enumerate(children[node])
                ]
        return cls(np.array(centres), children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int64)
        stack = [(_ROOT, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if (children := self.children[node]) and len(rows):
                labels = (
                    points[rows] @ self.centres[children.start : children.stop].T
                ).argmax(axis=1)
                stack += [
                    (child, rows[labels == k]) for k, child in enumerate(children)
                ]
        return leaves

    def visit_order(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest child and pushes its siblings onto a priority queue. The
        next descent starts from the queued node whose centre is nearest to `query`.
        """
        queue = [(0.0, _ROOT)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                distances = 1 - self.centres[children.start : children.stop] @ query
                (_, node), *siblings = sorted(zip(distances.tolist(), children))
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node
