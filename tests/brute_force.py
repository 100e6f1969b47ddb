"""Row-level NumPy reference implementations for validating the distributed models and metrics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd

from wardcast.functions.distributions import chi_square_tail
from wardcast.spec import HOSPITALISATION, StudySpec


def labels(rows: pd.DataFrame) -> np.ndarray:
    return (rows["tipo_paciente"] == "HOSPITALIZADO").to_numpy(int)


def key_buckets(rows: pd.DataFrame) -> np.ndarray:
    return np.array(
        [int(key) % 1000003 * 2654435761 % 1000 for key in rows["id_registro"]]
    )


def is_training(rows: pd.DataFrame) -> np.ndarray:
    return key_buckets(rows) < 700


def auroc(y_true: np.ndarray, y_score: np.ndarray) -> float:
    negative_scores = np.sort(y_score[y_true == 0])
    n_below, n_at_or_below = (
        np.searchsorted(negative_scores, y_score[y_true == 1], side)
        for side in ("left", "right")
    )
    return float(np.mean((n_below + n_at_or_below) / 2) / len(negative_scores))


def log_loss(y_true: np.ndarray, y_prob: np.ndarray) -> float:
    return float(-np.mean(np.log(np.where(y_true == 1, y_prob, 1 - y_prob))))


def chi_square_p_value(values: np.ndarray, y_true: np.ndarray) -> float:
    observed = pd.crosstab(values, y_true).to_numpy(float)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    return chi_square_tail(
        ((observed - expected) ** 2 / expected).sum(), len(observed) - 1
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def fit_damped_newton(
    design: np.ndarray, y_true: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return coefficients and covariance from Newton's method with step halving. Raise if it does not converge."""
    sign = 2 * y_true - 1

    def loss(coefficients: np.ndarray) -> float:
        return weights @ np.logaddexp(0, -sign * (design @ coefficients))

    coefficients = np.zeros(design.shape[1])
    for _ in range(200):
        error_prob = sigmoid(-sign * (design @ coefficients))
        gradient = design.T @ (weights * sign * error_prob)
        covariance = np.linalg.inv(
            (design.T * (weights * error_prob * (1 - error_prob))) @ design
        )
        if np.abs(gradient).max() < 1e-8:
            return coefficients, covariance
        step = covariance @ gradient
        while loss(coefficients + step) > loss(coefficients) * (1 + 1e-13):
            step /= 2
        coefficients = coefficients + step
    raise AssertionError(
        f"the row-by-row fit has not converged: its gradient is {gradient}"
    )


class Logit:
    """A logistic regression fitted to unaggregated rows using Newton's method."""

    def __init__(
        self,
        rows: pd.DataFrame,
        spec: StudySpec = HOSPITALISATION,
        weighted: bool = True,
        scaled: bool = True,
        alpha: float | None = None,
        names: Sequence[str] | None = None,
    ) -> None:
        self.spec = spec
        self.levels = {column: Counter(rows[column]) for column in spec.categorical}
        self.low, self.high = (
            (rows["edad"].min(), rows["edad"].max()) if scaled else (0, 1)
        )
        y_true = labels(rows)
        self.names = list(names or self._all_but_the_rarest())
        if alpha:
            self.names = [
                name
                for name in self.names
                if chi_square_p_value(self._feature(rows, name), y_true) < alpha
            ]

        design = self._design(rows)
        weights = (
            np.where(y_true == 1, 1 - y_true.mean(), y_true.mean())
            if weighted
            else np.ones(len(y_true))
        )
        self.solution, self.covariance = fit_damped_newton(design, y_true, weights)

    @property
    def terms(self) -> dict[str, float]:
        return dict(zip(["intercept", *self.names], self.solution.tolist()))

    def log_odds(self, rows: pd.DataFrame) -> np.ndarray:
        return self._design(rows) @ self.solution

    def risk(self, rows: pd.DataFrame) -> np.ndarray:
        """Return the probability of label 1, or NaN for rows with a null or an unseen category."""
        has_known_levels = np.all(
            [rows[column].isin(list(values)) for column, values in self.levels.items()],
            axis=0,
        )
        return np.where(has_known_levels, sigmoid(self.log_odds(rows)), np.nan)

    def _all_but_the_rarest(self) -> list[str]:
        return [
            f"{column}={value}"
            for column, counts in self.levels.items()
            for _, value in sorted((-count, value) for value, count in counts.items())[
                :-1
            ]
        ] + list(self.spec.numeric)

    def _feature(self, rows: pd.DataFrame, name: str) -> np.ndarray:
        column, is_indicator, value = name.partition("=")
        if is_indicator:
            return (rows[column] == value).to_numpy(float)
        return (rows[column].to_numpy(float, na_value=np.nan) - self.low) / (
            self.high - self.low
        )

    def _design(self, rows: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(rows)), *(self._feature(rows, name) for name in self.names)]
        )
