"""Robust linear regression on trips that Spark has pre-aggregated into grid cells."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, floor, log1p

from cabstand.functions.trips import trip_minutes

MIN_MINUTES = 1
MAX_MINUTES = 180
MAX_MILES = 100

_BINS_PER_LOG_UNIT = 6
_LARGE_CELL_QUANTILE = 0.99
_IRLS_ITERATIONS = 20
_CAUCHY_SCALE = 3.5
_MIN_ERROR = 1e-6


def is_in_training_range() -> Column:
    """Return whether a trip's duration and distance are within the range the models support."""
    miles = col("trip_distance")
    return (
        trip_minutes().between(MIN_MINUTES, MAX_MINUTES)
        & (miles > 0)
        & (miles <= MAX_MILES)
    )


def log_bin(value: Column) -> Column:
    """Return the log-scale bin of a non-negative value. Values up to 1000 fall into 42 bins."""
    return floor(log1p(value) * _BINS_PER_LOG_UNIT)


def collect_cell_means(
    rows: DataFrame, grid: Sequence[Column], **measures: Column
) -> dict[str, np.ndarray]:
    """Collect the row count (``rows``) and the mean of each measure per non-empty grid cell.

    The result is collected to the driver, so ``grid`` must have bounded cardinality.
    """
    means = [avg(measure).alias(name) for name, measure in measures.items()]
    cells = (
        rows.groupBy(*grid)
        .agg(count("*").alias("rows"), *means)
        .select("rows", *measures)
    )
    table = cells.toArrow().sort_by([(name, "ascending") for name in measures])
    if not table.num_rows:
        raise ValueError("There are no trips to learn from.")
    return {name: table[name].to_numpy() for name in table.column_names}


def fit_robust_regression(
    features: np.ndarray,
    target: np.ndarray,
    rows: np.ndarray,
    penalty: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit linear coefficients by iteratively reweighted least squares, downweighting outliers.

    Each cell is weighted by its row count in ``rows``, capped at a high quantile so that a heavily
    duplicated trip cannot skew the fit. ``penalty`` is a ridge penalty that shrinks a coefficient
    toward zero, expressed as an equivalent number of rows.
    """
    base_weights = np.minimum(
        rows, np.quantile(rows, _LARGE_CELL_QUANTILE, method="lower")
    )
    ridge = np.eye(features.shape[1]) * penalty
    weights = base_weights
    for _ in range(_IRLS_ITERATIONS):
        weighted_features = features.T * weights
        coefficients = np.linalg.lstsq(
            weighted_features @ features + ridge, weighted_features @ target
        )[0]
        abs_residuals = np.abs(target - features @ coefficients)
        residual_scale = np.quantile(
            abs_residuals, 0.75, weights=base_weights, method="inverted_cdf"
        )
        weights = base_weights / (
            1 + (abs_residuals / (_CAUCHY_SCALE * residual_scale + _MIN_ERROR)) ** 2
        )
    return coefficients
