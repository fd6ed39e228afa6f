"""Dense clusters of near-duplicate unit vectors, whose links can be counted without pairwise comparison.

A *dense cluster* contains the vectors within half the threshold angle of a centroid. By the triangle inequality,
every pair of its members is linked. This holds for any centroid, so centroids can be estimated from a sample:
missing a cluster increases runtime but does not lose any links.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

NO_DENSE_CLUSTER = -1

_CANDIDATES = 1024
_CANDIDATE_BATCH_SIZE = 16
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class DenseClusters:
    """Assigns a vector to its nearest centroid in ``centres`` if their cosine similarity exceeds ``reach``."""

    centres: np.ndarray
    reach: float

    @classmethod
    def find(cls, sample: np.ndarray, threshold: float, min_cluster_size: int) -> Self:
        """Find dense clusters of at least ``min_cluster_size`` vectors in a randomly ordered sample.

        The first ``_CANDIDATES`` vectors are checked. If one has enough neighbours, their mean is tried as a centroid.
        """
        min_similarity = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
        centroids, unassigned = [], sample
        for start in range(0, min(len(sample), _CANDIDATES), _CANDIDATE_BATCH_SIZE):
            candidates = sample[start : start + _CANDIDATE_BATCH_SIZE]
            for candidate in candidates[
                (unassigned @ candidates.T >= threshold).sum(axis=0) >= min_cluster_size
            ]:
                neighbour_sum = unassigned[unassigned @ candidate >= threshold].sum(
                    axis=0
                )
                centroid = neighbour_sum / (np.linalg.norm(neighbour_sum) or 1)
                is_member = unassigned @ centroid > min_similarity
                if is_member.sum() >= min_cluster_size:
                    centroids.append(centroid)
                    unassigned = unassigned[~is_member]
        return cls(np.reshape(centroids, (-1, sample.shape[1])), min_similarity)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cluster index, or ``NO_DENSE_CLUSTER`` if it is unassigned."""
        if not len(self.centres):
            return np.full(len(vectors), NO_DENSE_CLUSTER)
        similarities = vectors @ self.centres.T
        return np.where(
            similarities.max(axis=1) > self.reach,
            similarities.argmax(axis=1),
            NO_DENSE_CLUSTER,
        )

    def thinned(self, sample: np.ndarray) -> np.ndarray:
        """Replace each dense cluster in the sample with its centroid so it cannot dominate an index's inverted lists."""
        return np.vstack([self.centres, sample[self.of(sample) == NO_DENSE_CLUSTER]])
