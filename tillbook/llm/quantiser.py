"""The quantiser for an inverted file index with product-quantised residuals (IVF-PQ).

See Jégou, Douze and Schmid, "Product quantization for nearest neighbor search" (2011). The sample
size limits the number of coarse centroids. When a corpus needs more inverted lists, the dimensions
are split round-robin into parts with their own centroids, and each list combines one centroid per
part (Babenko and Lempitsky, "The inverted multi-index", 2012). This gives many lists while keeping
the model small.
"""

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 4
CODES_PER_SUBSPACE = 64
SAMPLES_PER_CENTROID = 8
KMEANS_ITERATIONS = 6
# Lower bound on centroid spacing, so rounding cannot push a cell boundary outside the search radius.
MIN_SPACING = 1e-6


@dataclass(frozen=True)
class ProductQuantiser:
    """Coarse ``centroids`` for each part, and ``codebooks`` for each subspace of the residuals."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> "ProductQuantiser":
        """Fit k-means on the fewest parts that yield about ``lists`` lists, then on the residuals."""
        max_centroids, num_parts = (
            max(2, math.ceil(len(sample) / SAMPLES_PER_CENTROID)),
            1,
        )
        while max_centroids**num_parts < lists and num_parts < sample.shape[1]:
            num_parts += 1
        k = min(max_centroids, math.ceil(lists ** (1 / num_parts)))
        alignment = math.lcm(num_parts, SUBSPACE_WIDTH)
        points = _resize_vectors(
            sample, math.ceil(sample.shape[1] / alignment) * alignment
        )
        centroids = np.array(
            [_k_means(part, k) for part in _split_by_part(points, num_parts)]
        )
        residuals = points - _list_centroids(
            _nearest_lists(points, centroids), centroids
        )
        codebooks = [
            _k_means(subspace, CODES_PER_SUBSPACE)
            for subspace in _split_by_subspace(residuals)
        ]
        return cls(centroids, np.array(codebooks))

    @property
    def width(self) -> int:
        return len(self.codebooks) * SUBSPACE_WIDTH

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Zero-pad or truncate vectors to the model's width. Neither increases distances."""
        return _resize_vectors(vectors, self.width)

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's list id, code per subspace and reconstruction error."""
        list_ids = _nearest_lists(points, self.centroids)
        tables = self._tables(points - _list_centroids(list_ids, self.centroids))
        return (
            list_ids,
            tables.argmin(-1).T.astype(np.uint8),
            np.sqrt(tables.min(-1).sum(0)),
        )

    def probes(self, points: np.ndarray, radius: float) -> list[np.ndarray]:
        """Return, per point, the lists whose boundaries with its own cell lie within ``radius``."""
        distances = _squared_distances(
            _split_by_part(points, len(self.centroids)), self.centroids
        )
        nearest = np.take_along_axis(
            self.centroids, distances.argmin(-1, keepdims=True), 1
        )
        spacing = np.maximum(
            np.sqrt(_squared_distances(nearest, self.centroids)), MIN_SPACING
        )
        margins = (distances - distances.min(-1, keepdims=True)) / (2 * spacing)
        return [
            _lists_within(point_margins, radius)
            for point_margins in margins.swapaxes(0, 1)
        ]

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from unquantised queries to the encoded points of one list."""
        tables = self._tables(
            queries - _list_centroids(np.array([list_id]), self.centroids)
        )
        return np.sqrt(sum(table[:, column] for table, column in zip(tables, codes.T)))

    def _tables(self, residuals: np.ndarray) -> np.ndarray:
        return _squared_distances(_split_by_subspace(residuals), self.codebooks)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite non-zero vectors in double precision, rescaling to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _resize_vectors(vectors: np.ndarray, width: int) -> np.ndarray:
    resized = np.zeros((*vectors.shape[:-1], width))
    resized[..., : vectors.shape[-1]] = vectors[..., :width]
    return resized


def _nearest_lists(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each point's list id: the flattened multi-index of its nearest centroid per part."""
    num_parts, num_centroids, _ = centroids.shape
    centroid_ids = _squared_distances(
        _split_by_part(points, num_parts), centroids
    ).argmin(-1)
    return np.ravel_multi_index(centroid_ids, [num_centroids] * num_parts)


def _list_centroids(lists: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    num_parts, num_centroids, _ = centroids.shape
    centroid_ids = np.unravel_index(lists, [num_centroids] * num_parts)
    selected = [
        part_centroids[ids] for part_centroids, ids in zip(centroids, centroid_ids)
    ]
    return np.stack(selected, -1).reshape(len(lists), -1)


def _lists_within(margins: np.ndarray, radius: float) -> np.ndarray:
    """Build the list ids within ``radius`` part by part, given the distances to cell boundaries.

    Parts have disjoint dimensions, so their squared distances are additive.
    """
    list_ids = np.zeros(1, np.int64)
    partial_sums = np.zeros(1)
    for part_margins in margins:
        candidates = np.flatnonzero(part_margins <= radius)
        totals = np.add.outer(partial_sums, np.square(part_margins[candidates]))
        rows, cols = np.nonzero(totals <= radius**2)
        list_ids = list_ids[rows] * len(part_margins) + candidates[cols]
        partial_sums = totals[rows, cols]
    return list_ids


def _split_by_part(points: np.ndarray, num_parts: int) -> np.ndarray:
    return np.ascontiguousarray(
        points.reshape(len(points), -1, num_parts).transpose(2, 0, 1)
    )


def _split_by_subspace(points: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        points.reshape(len(points), -1, SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * others.swapaxes(-1, -2))
    distances += np.square(points).sum(-1)[..., None]
    distances += np.square(others).sum(-1)[..., None, :]
    return np.maximum(distances, 0, out=distances)


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    centroids = points[np.random.default_rng(0).permutation(len(points))[:k]]
    for _ in range(KMEANS_ITERATIONS):
        nearest = _squared_distances(points, centroids).argmin(-1)
        cluster_sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        totals = np.transpose(
            [np.bincount(nearest, coords, len(centroids)) for coords in points.T]
        )
        centroids = np.where(
            cluster_sizes > 0, totals / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
