"""A hierarchical k-means tree over unit vectors, with best-bin-first search.

See Muja and Lowe, "Fast Approximate Nearest Neighbors with Automatic Algorithm Configuration".
"""

import heapq
import math
from collections import deque
from collections.abc import Iterator

import numpy as np

_KMEANS_ITERATIONS = 10


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


class KMeansTree:
    """A k-means tree numbered breadth-first from root 0, so siblings have consecutive ids."""

    def __init__(self, sample: np.ndarray, branching: int, leaf_samples: float) -> None:
        """Split nodes until each has at most `leaf_samples` points or forms a single cluster."""
        rng = np.random.default_rng(0)
        centres = [np.zeros(sample.shape[1])]
        queue = deque([l2_normalize(sample)])
        self.children: list[range] = []
        while queue:
            points = queue.popleft()
            n_clusters = min(branching, math.ceil(len(points) / leaf_samples))
            clusters = (
                _spherical_kmeans(points, n_clusters, rng) if n_clusters > 1 else []
            )
            clusters = clusters if len(clusters) > 1 else []
            self.children.append(range(len(centres), len(centres) + len(clusters)))
            centres += [centre for centre, _ in clusters]
            queue.extend(members for _, members in clusters)
        self.centres = np.array(centres)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if children := self.children[node]:
                nearest = (
                    vectors[rows] @ self.centres[children.start : children.stop].T
                ).argmax(1)
                stack += [
                    (children[idx], rows[nearest == idx]) for idx in np.unique(nearest)
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, always expanding the nearest queued node."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                distances = -(self.centres[children.start : children.stop] @ query)
                for entry in zip(distances.tolist(), children):
                    heapq.heappush(queue, entry)
            else:
                yield node


def _spherical_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run spherical k-means and return (centre, members) for each non-empty cluster."""
    centres = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = (points @ centres.T).argmax(axis=1)
        centres = l2_normalize((labels == np.arange(n_clusters)[:, None]) @ points)
    labels = (points @ centres.T).argmax(axis=1)
    return [(centres[label], points[labels == label]) for label in np.unique(labels)]
