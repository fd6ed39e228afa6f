"""Inverted lists with product-quantized residuals (Jégou, Douze and Schmid, TPAMI 2011), for unit vectors."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

_CODEBOOK_SIZE = 256
_BATCH_ROWS = 1024
_CALIBRATION_ROWS = 4096


@dataclass(frozen=True)
class Quantizer:
    """IVF-PQ quantizer: assigns a vector to its nearest centroid and encodes the residual in one byte per subspace."""

    centroids: np.ndarray
    codebooks: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspace_size: int = 8) -> Self:
        """Train the coarse centroids and then the residual codebooks with k-means."""
        rng = np.random.default_rng(0)
        centroids = _k_means(sample, lists, rng)
        subsample = sample[: 32 * _CODEBOOK_SIZE]
        residuals = subsample - centroids[_find_nearest_centroids(subsample, centroids)]
        subspaces = np.array_split(
            residuals, math.ceil(sample.shape[1] / subspace_size), axis=1
        )
        return cls(
            centroids,
            tuple(_k_means(subspace, _CODEBOOK_SIZE, rng) for subspace in subspaces),
        )

    def probes_needed(self, held_out: np.ndarray, cosine: float, recall: float) -> int:
        """Estimate how many lists to probe to reach ``recall`` for neighbours at exactly this cosine similarity.

        Neighbours are simulated by rotating the held-out vectors by that angle in a random direction. These vectors
        must not have been used in ``fit``: training vectors pull their centroids towards themselves, which would
        greatly underestimate the number of probes.
        """
        queries = np.resize(held_out, (_CALIBRATION_ROWS, held_out.shape[1]))
        orthogonal = np.random.default_rng(0).normal(size=queries.shape)
        orthogonal -= queries * (orthogonal * queries).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6
        )
        list_ids = _find_nearest_centroids(
            cosine * queries + math.sqrt(1 - cosine**2) * orthogonal, self.centroids
        )
        ranks = [
            (distances < distances[list_id]).sum()
            for start in range(0, len(queries), _BATCH_ROWS)
            for distances, list_id in zip(
                _ranking_distances(
                    queries[start : start + _BATCH_ROWS], self.centroids
                ),
                list_ids[start:],
                strict=False,
            )
        ]
        return 1 + int(np.quantile(ranks, recall, method="higher"))

    def nearest_lists(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ids of each vector's ``num_probes`` nearest lists, closest first."""
        distances = _ranking_distances(vectors, self.centroids)
        list_ids = np.argpartition(distances, num_probes - 1, axis=1)[:, :num_probes]
        return np.take_along_axis(
            list_ids,
            np.argsort(np.take_along_axis(distances, list_ids, axis=1)),
            axis=1,
        )

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code within its assigned list and its reconstruction error."""
        residuals = vectors - self.centroids[list_ids]
        codes = [
            _find_nearest_centroids(part, codebook)
            for part, codebook in zip(
                self._subspaces(residuals), self.codebooks, strict=True
            )
        ]
        reconstructed = np.hstack(
            [
                codebook[code]
                for codebook, code in zip(self.codebooks, codes, strict=True)
            ]
        )
        return np.column_stack(codes).astype(np.uint8), np.linalg.norm(
            residuals - reconstructed, axis=1
        )

    def asymmetric_distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's codes (rows) to unquantized queries (columns) with lookup tables."""
        distances = np.zeros((len(codes), len(queries)), np.float32)
        subspaces = self._subspaces(
            queries.astype(np.float32) - self.centroids[list_id]
        )
        for subspace, codebook, code in zip(
            subspaces, self.codebooks, codes.T, strict=True
        ):
            lookup_table = _ranking_distances(codebook, subspace) + (
                codebook * codebook
            ).sum(axis=1, keepdims=True)
            distances += lookup_table[code]
        return distances

    def _subspaces(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.array_split(vectors, len(self.codebooks), axis=1)


def _ranking_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect the ranking of centroids."""
    distances = points @ (-2 * centroids.T)
    distances += (centroids * centroids).sum(axis=1)
    return distances


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    starts = range(0, len(points), _BATCH_ROWS)
    return np.concatenate(
        [
            _ranking_distances(points[i : i + _BATCH_ROWS], centroids).argmin(axis=1)
            for i in starts
        ]
    )


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator, iterations: int = 8
) -> np.ndarray:
    """Fit k-means centroids. Convergence is not required: centroid quality affects performance, not correctness."""
    points = points.astype(np.float32)
    centroids = points[rng.permutation(len(points))[:num_clusters]]
    for _ in range(iterations):
        assignments = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [
                np.bincount(assignments, coordinates, len(centroids))
                for coordinates in points.T
            ]
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids).astype(
            np.float32
        )
    return centroids
