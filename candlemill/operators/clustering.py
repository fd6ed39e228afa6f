"""Cluster symbols into peer groups by volatility and liquidity using k-means.

A single k-means run can converge to a poor local optimum, and restarts on the full dataset are expensive. Spark
therefore aggregates the symbols into the cells of a fixed grid, multiple initializations run on those few cells,
and the best result is refined on all symbols. The output is deterministic and independent of partitioning.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.sql import columns, with_columns
from candlemill.operators.statistics import with_returns

FEATURES = ("log_volatility", "log_volume")
NUM_CLUSTERS = 4
MIN_RETURNS = 20

# Cells are 1/16 standard deviation wide near the mean and widen outwards: under 500 per axis for 10**12 symbols.
_CELLS_PER_DEVIATION = 16
_NUM_INITIALIZATIONS = 48
_MAX_ITERATIONS = 100

# Refinement has converged when at most this fraction of symbols would change clusters.
_CONVERGENCE_TOLERANCE = 0.005

# Floating-point sums depend on row order, so round them to keep the model reproducible.
_DECIMALS = 10


@dataclass(frozen=True)
class PeerModel:
    """Feature scaling parameters and cluster centroids in standardized units."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def scale(self, profiles: DataFrame) -> DataFrame:
        """Add the standardized features (z-scores) as ``x`` and ``y``. A constant feature becomes 0."""
        x, y = (
            f"({name} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
            for name, mean, stddev in zip(
                FEATURES, self.means, self.deviations, strict=True
            )
        )
        return with_columns(profiles, x=x, y=y)

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest centroid."""
        return with_columns(
            self.scale(profiles), cluster_id=_nearest_centroid_expr(self.centres)
        ).drop("x", "y")


def symbol_profiles(bars: DataFrame) -> DataFrame:
    """Compute log volatility and log median volume for symbols with enough returns and valid values for both."""
    stats_df = (
        with_returns(bars)
        .groupBy("symbol")
        .agg(
            *columns(
                returns="count(daily_return)",
                volatility="stddev_samp(daily_return)",
                volume="median(volume)",
            )
        )
    )
    is_eligible = f"returns >= {MIN_RETURNS} AND volatility > 0 AND volatility < double('Infinity') AND volume > 0"
    return stats_df.filter(is_eligible).selectExpr(
        "symbol", "ln(volatility) AS log_volatility", "ln(volume) AS log_volume"
    )


def fit_peer_groups(profiles: DataFrame, num_clusters: int = NUM_CLUSTERS) -> PeerModel:
    """Fit the k-means model. ``profiles`` is read several times and should be checkpointed."""
    moments = profiles.selectExpr(
        *[
            f"round(coalesce({moment}({name}), 0), {_DECIMALS})"
            for moment in ("avg", "stddev_pop")
            for name in FEATURES
        ]
    ).first()
    means = list(moments[:2])
    stddevs = list(moments[2:])
    points = PeerModel(means, stddevs, []).scale(profiles)
    cell_exprs = {
        f"cell_{axis}": f"floor(asinh({axis}) * {_CELLS_PER_DEVIATION})"
        for axis in "xy"
    }
    cells = sorted(
        points.groupBy(*columns(**cell_exprs)).agg(*_centroid_aggregates()).collect()
    )
    if not cells:
        return PeerModel(means, stddevs, [[0.0, 0.0]])
    initial_centroids = _initialize_centroids(
        np.array([(c.x, c.y) for c in cells]),
        np.array([c.symbols for c in cells]),
        num_clusters,
    )
    return PeerModel(
        means,
        stddevs,
        _refine_centroids(points, initial_centroids.tolist(), num_clusters),
    )


def _centroid_aggregates() -> list:
    return columns(
        x=f"round(avg(x), {_DECIMALS})",
        y=f"round(avg(y), {_DECIMALS})",
        symbols="count(*)",
    )


def _distances_expr(centroids: list[list[float]]) -> str:
    return (
        "array("
        + ", ".join(f"hypot(x - {x!r}D, y - {y!r}D)" for x, y in centroids)
        + ")"
    )


def _nearest_centroid_expr(centroids: list[list[float]]) -> str:
    return f"int(array_position({_distances_expr(centroids)}, array_min({_distances_expr(centroids)}))) - 1"


def _refine_centroids(
    points: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on all points and return centroids whose assignments are stable within the tolerance."""
    previous = None
    for _ in range(_MAX_ITERATIONS):
        reassigned_expr = (
            f"count_if({_nearest_centroid_expr(previous)} != {_nearest_centroid_expr(centroids)})"
            if previous
            else "count(*)"
        )
        clusters = sorted(
            points.groupBy(*columns(cluster=_nearest_centroid_expr(centroids)))
            .agg(*_centroid_aggregates(), *columns(moved=reassigned_expr))
            .collect()
        )
        if sum(cluster.moved for cluster in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            cluster.symbols for cluster in clusters
        ):
            return previous
        means = [[cluster.x, cluster.y] for cluster in clusters]
        extra_centroids = (
            _find_farthest_point(points, means) if len(means) < num_clusters else []
        )
        previous = (
            centroids if len(means) == len(centroids) and not extra_centroids else None
        )
        centroids = means + extra_centroids
    raise RuntimeError(
        f"the peer groups have not settled after {_MAX_ITERATIONS} steps"
    )


def _find_farthest_point(
    points: DataFrame, centroids: list[list[float]]
) -> list[list[float]]:
    """Find the point farthest from its nearest centroid, to seed a missing cluster.

    Returns a single-element list, or an empty list if every point coincides with a centroid.
    """
    candidates_df = with_columns(
        points, distance=f"array_min({_distances_expr(centroids)})"
    ).filter(f"distance > 1e-{_DECIMALS}")
    return [
        [row.x, row.y]
        for row in candidates_df.orderBy(F.desc("distance"), "x", "y").take(1)
    ]


def _initialize_centroids(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the lowest-inertia centroids from several weighted k-means++ runs on the grid cells."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (cells[:, :1] - centroids[:, 0]) ** 2 + (
            cells[:, 1:] - centroids[:, 1]
        ) ** 2

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = cells[:0], weights
        while len(centroids) < num_clusters and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            member_weights = (
                squared_distances(centroids).argmin(axis=1)
                == np.arange(len(centroids))[:, None]
            ) * weights
            member_weights = member_weights[member_weights.any(axis=1)]
            centroids, previous = (
                member_weights @ cells / member_weights.sum(axis=1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, previous):
                break
        return centroids

    return min(
        (run_kmeans() for _ in range(_NUM_INITIALIZATIONS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
