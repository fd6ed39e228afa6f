"""Brute-force reference implementation of connected components."""

import numpy as np


def expected_clusters(adjacency: np.ndarray) -> list[tuple[int, int, int, bool]]:
    """Return each node's index, degree, lowest reachable node, and whether it is that lowest node."""
    identity = np.eye(len(adjacency), dtype=bool)
    reachable = adjacency | identity
    while ((expanded := reachable.astype(float) @ reachable > 0) != reachable).any():
        reachable = expanded
    degrees = (adjacency & ~identity).sum(axis=1).tolist()
    cluster_ids = reachable.argmax(axis=1).tolist()
    return [
        (node, degrees[node], cluster_ids[node], cluster_ids[node] == node)
        for node in range(len(adjacency))
    ]
