"""Market regime clustering with k-means.

The feature vectors lie in the unit cube, so Spark first aggregates them to a grid. K-means then
runs on the non-empty cells, whose count is bounded regardless of input size, and Spark assigns each
point to its nearest centre. This takes two passes instead of one per iteration and is
deterministic.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, count

from wickwork.functions.columns import clamp
from wickwork.keys import CANDLE_KEY
from wickwork.operators.features import compute_features

FEATURE_COLUMNS = ("trend_strength", "momentum", "volatility")
FULL_VOLATILITY_WIDTH = 0.2

RESTARTS = 6
MAX_ITERATIONS = 200
SEED = 0

# A grid with fewer than TARGET_CELL_COUNT non-empty cells is refined. This bounds the cell count
# at 41 ** 3 initially and TARGET_CELL_COUNT * GRID_REFINEMENT_FACTOR ** 3 after refinement.
GRID_STEPS = 40
TARGET_CELL_COUNT = 1_000
GRID_REFINEMENT_FACTOR = 4


def compute_market_features(candles: DataFrame) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` for each candle after the warm-up period."""
    volatility = clamp(col("bb_width") / FULL_VOLATILITY_WIDTH, 0, 1)
    return (
        compute_features(candles, ["adx14", "rsi14", "bb_width"])
        .dropna()
        .select(
            *CANDLE_KEY,
            (col("adx14") / 100).alias("trend_strength"),
            (col("rsi14") / 100).alias("momentum"),
            volatility.alias("volatility"),
        )
    )


def fit_centres(features: DataFrame, clusters: int) -> np.ndarray:
    """Return ``clusters`` centres as sorted rows, or fewer if there are fewer distinct points."""
    points, weights = _aggregate_to_grid(features)
    if len(points) <= clusters:
        return points
    rng = np.random.default_rng(SEED)
    fits = [_k_means(points, weights, clusters, rng) for _ in range(RESTARTS)]
    _, centres = min(fits, key=lambda fit: fit[0])
    return np.array(sorted(centres.tolist()))


def nearest_centre(centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to each row's feature vector."""

    def squared_distance(centre: list[float]) -> Column:
        diffs = [
            col(feature) - value for feature, value in zip(FEATURE_COLUMNS, centre)
        ]
        return sum(diff * diff for diff in diffs)

    distances = array(*map(squared_distance, centres.tolist())).cast("array<double>")
    return array_position(distances, array_min(distances)).cast("int") - 1


def _aggregate_to_grid(features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the midrange and count of each cell's points, refining the grid as needed."""
    num_bins = float(GRID_STEPS)
    while True:
        cells = (
            features.groupBy(
                *(
                    col(name) * num_bins - col(name) * num_bins % 1
                    for name in FEATURE_COLUMNS
                )
            )
            .agg(count("*"), *map(F.min, FEATURE_COLUMNS), *map(F.max, FEATURE_COLUMNS))
            .toArrow()
        )
        cell_stats = np.column_stack([column.to_numpy() for column in cells.columns])
        cell_stats = cell_stats[np.lexsort(cell_stats.T)]
        _, weights, mins, maxs = np.split(
            cell_stats,
            np.cumsum([len(FEATURE_COLUMNS), 1, len(FEATURE_COLUMNS)]),
            axis=1,
        )
        if len(cell_stats) >= TARGET_CELL_COUNT or not ((maxs - mins) ** 2).any():
            return (mins + maxs) / 2, weights.ravel()
        num_bins *= GRID_REFINEMENT_FACTOR


def _k_means(
    points: np.ndarray, weights: np.ndarray, clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm with k-means++ initialisation, reseeding empty clusters."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum(
            (coords - centre_coords[:, None]) ** 2
            for coords, centre_coords in zip(points.T, centres.T)
        )

    def sample_point(sample_weights: np.ndarray) -> np.ndarray:
        return points[
            rng.choice(len(points), size=1, p=sample_weights / sample_weights.sum())
        ]

    means, labels = sample_point(weights), None
    for _ in range(MAX_ITERATIONS):
        centres = means
        while len(centres) < clusters:
            centres = np.vstack(
                [
                    centres,
                    sample_point(weights * squared_distances(centres).min(axis=0)),
                ]
            )
        previous_labels, labels = labels, squared_distances(centres).argmin(axis=0)
        if np.array_equal(previous_labels, labels):
            break
        cluster_weights = np.bincount(labels, weights)
        sums = np.column_stack(
            [np.bincount(labels, weights * coords) for coords in points.T]
        )
        means = sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]
    return weights @ squared_distances(centres).min(axis=0), centres
