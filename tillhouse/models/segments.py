"""K-means segmentation of sellers by sales volume and order size.

K-means often converges to a poor local optimum, and each restart would take many passes over all sellers.
The restarts therefore run on a small histogram, and only the best result is refined on the full data.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import materialize

_MEASURES = ("total_orders", "avg_amount", "avg_quantity")
_Z_SCORE_COLUMNS = tuple(f"z_{name}" for name in _MEASURES)

# Histogram cells are 0.25 standard deviations wide at the mean and widen in proportion to their distance from it.
# They cover every seller, with at most 90 cells per axis even for a billion sellers.
_CELLS_PER_DEVIATION = 4

_NUM_INITIALISATIONS = 64
_MAX_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-3


def segment_sellers(
    sales: DataFrame, num_segments: int = 4, seed: int = 0, max_steps: int = _MAX_STEPS
) -> DataFrame:
    """Return each seller's order count, mean amount, mean quantity and zero-based `segment`.

    Distances use the standardised logarithms of the three measures. Segments are numbered by ascending order count.
    There are fewer than `num_segments` only if there are too few distinct points. If the fit has not converged
    after `max_steps`, it is returned with a `RuntimeWarning`.
    """
    sellers = materialize(
        sales.groupBy("employee_id").agg(
            F.count("*").alias("total_orders"),
            F.avg("amount").alias("avg_amount"),
            F.avg(F.abs(F.col("quantity").cast("bigint"))).alias("avg_quantity"),
        )
    )
    points = _standardise_measures(sellers)
    cells = _build_histogram(points)
    if len(cells) <= 1:
        return sellers.withColumn("segment", F.lit(0))
    initial_centroids = _add_missing_centroids(
        points,
        _initialise_centroids(cells, num_segments, np.random.default_rng(seed)),
        num_segments,
    )
    centroids = _refine_centroids(points, initial_centroids, max_steps)
    return points.select(
        *sellers.columns, _nearest_centroid(centroids).alias("segment")
    )


def _standardise_measures(sellers: DataFrame) -> DataFrame:
    logs = [F.log1p(name) for name in _MEASURES]
    moments = sellers.agg(
        *[F.array(F.avg(log), F.stddev_pop(log)) for log in logs]
    ).first()
    z_scores = [
        (log - mean) / stddev if stddev else F.lit(0.0)
        for log, (mean, stddev) in zip(logs, moments, strict=True)
    ]
    return sellers.withColumns(dict(zip(_Z_SCORE_COLUMNS, z_scores, strict=True)))


def _build_histogram(points: DataFrame) -> np.ndarray:
    """Return one row per non-empty cell, holding the mean of its points followed by their count."""
    cell = F.array(
        *[F.round(F.asinh(axis) * _CELLS_PER_DEVIATION) for axis in _Z_SCORE_COLUMNS]
    )
    rows = (
        points.groupBy(cell)
        .agg(*[F.avg(axis) for axis in _Z_SCORE_COLUMNS], F.count("*"))
        .collect()
    )
    return np.array([row[1:] for row in sorted(rows)], dtype=float)


def _initialise_centroids(
    cells: np.ndarray, num_segments: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ repeatedly on the weighted cells and return the best run's centroids, at most one per cell."""
    cell_means, weights = cells[:, :-1], cells[:, -1]

    def cell_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None, :] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, len(_Z_SCORE_COLUMNS)))
        sampling_weights = weights
        for _ in range(min(num_segments, len(cells))):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cell_means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * cell_distances(centroids).min(axis=1)
        for _ in range(_MAX_STEPS):
            previous = centroids.copy()
            nearest = cell_distances(centroids).argmin(axis=1)
            for index in np.unique(nearest):
                centroids[index] = np.average(
                    cell_means[nearest == index],
                    axis=0,
                    weights=weights[nearest == index],
                )
            if np.array_equal(previous, centroids):
                break
        return centroids

    return min(
        (run_kmeans() for _ in range(_NUM_INITIALISATIONS)),
        key=lambda centroids: weights @ cell_distances(centroids).min(axis=1),
    )


def _add_missing_centroids(
    points: DataFrame, centroids: np.ndarray, num_segments: int
) -> np.ndarray:
    """If the histogram gave too few centroids, repeatedly add the point farthest from the existing ones."""
    while len(centroids) < num_segments:
        squared_distance, *farthest = points.agg(
            F.max(
                F.struct(F.array_min(_squared_distances(centroids)), *_Z_SCORE_COLUMNS)
            )
        ).first()[0]
        if squared_distance < _CONVERGENCE_TOLERANCE**2:
            break
        centroids = np.vstack([centroids, farthest])
    return centroids


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, max_steps: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all points until convergence or `max_steps`, and return the sorted centroids."""
    for _ in range(max_steps):
        previous, centroids = centroids, centroids.copy()
        for index, *mean in (
            points.groupBy(_nearest_centroid(previous))
            .agg(*[F.avg(axis) for axis in _Z_SCORE_COLUMNS])
            .collect()
        ):
            centroids[index] = mean
        if np.abs(centroids - previous).max() < _CONVERGENCE_TOLERANCE:
            break
    else:
        warnings.warn(
            f"The seller segments had not settled after {max_steps} steps",
            RuntimeWarning,
            stacklevel=3,
        )
    return np.array(sorted(centroids.tolist()))


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return an array of squared distances from the row's point to each centroid."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col(axis) - value) ** 2
            for axis, value in zip(_Z_SCORE_COLUMNS, centroid, strict=True)
        )

    return F.array(*map(squared_distance, centroids.tolist()))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid closest to the row's point."""
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
