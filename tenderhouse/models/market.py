"""Market-wide trend and seasonality, fitted on monthly totals."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HALF_LIFE_MONTHS = 12
TREND_DAMPING = 0.85

# Curvature penalties for the market's trends. The contract count trend can change slope within
# about a year; mean contract size is much noisier, so its trend is kept nearly linear.
COUNT_SMOOTHING_PENALTY = 500
SIZE_SMOOTHING_PENALTY = 500_000

# Prior weight, in months of data, that shrinks each market seasonal factor towards 1.
SEASON_PRIOR = 0.5


@dataclass(frozen=True)
class Market:
    """Market totals by signing month. The arrays stay small regardless of data volume.

    ``coverage`` is the estimated fraction of each month's contracts that has been loaded.
    """

    months: np.ndarray
    contracts: np.ndarray
    amount: np.ndarray
    routine: np.ndarray
    coverage: np.ndarray

    @classmethod
    def of(cls, history: DataFrame, first_month: int, last_month: int) -> "Market":
        measures = ("n", "amount", "routine")
        sums = [F.sum(name).alias(name) for name in measures]
        rows = history.groupBy("month", "collected").agg(*sums).collect()
        months = np.arange(first_month, last_month + 1)
        offsets = [row.month - first_month for row in rows]
        totals = [
            np.bincount(offsets, [row[name] for row in rows], len(months))
            for name in measures
        ]

        lag_counts = Counter()
        for row in rows:
            if row.collected is not None:
                lag_counts[row.collected - row.month] += row.n
        loaded_months = {row.collected for row in rows}
        covered_counts = [
            sum(n for lag, n in lag_counts.items() if month + lag in loaded_months)
            for month in months
        ]
        coverage = (
            np.array(covered_counts) / lag_counts.total()
            if lag_counts
            else np.ones(len(months))
        )
        return cls(months, *totals, coverage)

    @property
    def recency(self) -> np.ndarray:
        return 0.5 ** ((self.months[-1] - self.months) / HALF_LIFE_MONTHS)

    def outlook(self, future_months: np.ndarray) -> np.ndarray:
        """Forecast trend and seasonality for ``future_months`` as contract count times size."""
        has_data = self.contracts > 0
        coverage = np.maximum(self.coverage, 0.01)
        weights = has_data * coverage**2
        counts = np.where(has_data, self.contracts / coverage, 1)
        mean_sizes = np.where(has_data, self.routine / np.maximum(self.contracts, 1), 1)
        count_forecast = _extrapolate(
            self.months, counts, weights, COUNT_SMOOTHING_PENALTY, future_months
        )
        return count_forecast * _extrapolate(
            self.months, mean_sizes, weights, SIZE_SMOOTHING_PENALTY, future_months
        )


def _extrapolate(
    months: np.ndarray,
    values: np.ndarray,
    weights: np.ndarray,
    smoothing_penalty: float,
    future_months: np.ndarray,
) -> np.ndarray:
    """Decompose a positive series into a trend and twelve seasonal factors, and extrapolate both.

    Uses weighted least squares on the log values with a penalty on the trend's second differences
    (the Whittaker-Henderson smoother), which also interpolates months with zero weight.
    """
    n = len(months)
    design = np.column_stack([np.eye(n), np.eye(12)[months % 12]])
    first_diff = np.diff(np.eye(n, n + 12), axis=0)
    second_diff = np.diff(first_diff, axis=0)
    # The small first-difference penalty gives a flat trend when only one month is observed.
    penalty = (
        smoothing_penalty * second_diff.T @ second_diff + first_diff.T @ first_diff / n
    )
    penalty += np.diag([0] * n + [SEASON_PRIOR] * 12)
    weighted = design.T * weights
    trend, seasonality = np.split(
        np.linalg.solve(weighted @ design + penalty, weighted @ np.log(values)), [n]
    )

    end = np.flatnonzero(weights >= weights.max() / 4).max()
    slope = trend[end] - trend[max(end - 1, 0)]
    return np.exp(
        [
            trend[end] + slope * damped_trend_factor(future_months - months[end]),
            seasonality[future_months % 12],
        ]
    )


def damped_trend_factor(horizons: np.ndarray) -> np.ndarray:
    """Return the cumulative slope multiplier of a damped trend at each horizon, in months."""
    return TREND_DAMPING * (1 - TREND_DAMPING**horizons) / (1 - TREND_DAMPING)
