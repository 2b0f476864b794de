"""Ordinary least squares in a single aggregation. Only summary statistics are collected to the driver."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit

# Standardised features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. If rank-deficient, ``is_unique`` is false and this is the minimum-norm solution."""

    n_rows: int
    intercept: float
    slopes: dict[str, float]
    is_unique: bool
    r_squared: float | None

    def predict(self) -> Column:
        """Return a column expression for the predicted value."""
        return sum(
            (slope * col(name) for name, slope in self.slopes.items()),
            lit(self.intercept),
        )


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> LinearFit:
    """Regress ``target`` on non-null features with an intercept. ``r_squared`` is None for a constant target."""
    columns = [*features, target]
    upper_indices = np.triu_indices(len(columns))
    n_rows, means, covariances = df.agg(
        count("*"),
        array(*map(avg, columns)),
        array(*(covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices))),
    ).first()
    if n_rows == 0:
        return LinearFit(
            0, 0.0, dict.fromkeys(features, 0.0), is_unique=False, r_squared=None
        )

    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = covariances
    stddev = np.sqrt(np.diag(covariance)[:-1])
    stddev[stddev == 0] = 1.0
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    solution, _, rank, _ = np.linalg.lstsq(
        correlation, covariance[:-1, -1] / stddev, rcond=_COLLINEARITY_TOLERANCE
    )
    slopes = solution / stddev
    return LinearFit(
        n_rows=n_rows,
        intercept=float(means[-1] - slopes @ means[:-1]),
        slopes=dict(zip(features, slopes.tolist())),
        is_unique=rank == len(features),
        r_squared=(
            float(slopes @ covariance[:-1, -1] / covariance[-1, -1])
            if covariance[-1, -1]
            else None
        ),
    )
