"""A damped Newton solver for logistic regression that needs only aggregated likelihood statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

# Far more than any fit needs: even a covariate near the largest double converges in about 700 iterations.
MAX_STEPS = 1_000

_SOLVED, _NEARLY_SOLVED = 1e-10, 1e-6
_NO_CASES = 1e-9
_ROUNDING = 1e-13
_SINGULAR = 1e-12
_LONGEST_STEP = 5.0


class NotConverged(ArithmeticError):
    """Raised when the likelihood equations cannot be solved."""


class Factor(NamedTuple):
    """A sparse design matrix block of ``size`` terms, with one entry per row: ``values`` at index ``codes``."""

    size: int
    codes: np.ndarray
    values: np.ndarray | float = 1.0

    @classmethod
    def numeric(cls, values: np.ndarray) -> Factor:
        return cls(1, np.zeros(len(values), np.intp), values)


class LikelihoodStats(NamedTuple):
    """Likelihood statistics of a set of rows at given coefficients. They are additive across disjoint sets.

    ``gradient`` is each term's observed minus expected events. ``mass`` sums the absolute values of the
    same residuals, and ``support`` does so without weighting them by the term's values.
    """

    loss: float
    gradient: np.ndarray
    mass: np.ndarray
    support: np.ndarray
    information: np.ndarray

    @classmethod
    def of(
        cls,
        factors: Sequence[Factor],
        events: np.ndarray,
        non_events: np.ndarray,
        coefficients: np.ndarray,
    ) -> LikelihoodStats:
        """Compute the statistics of aggregated rows, given each row's counts of ``events`` and ``non_events``."""
        end_offsets = np.cumsum([factor.size for factor in factors])
        blocks = [
            (slice(end - factor.size, end), factor)
            for end, factor in zip(end_offsets, factors)
        ]
        log_odds = sum(
            coefficients[terms][factor.codes] * factor.values
            for terms, factor in blocks
        )
        event_loss = np.logaddexp(0, -log_odds)
        non_event_loss = np.logaddexp(0, log_odds)
        event_residuals = events * np.exp(-non_event_loss)
        non_event_residuals = non_events * np.exp(-event_loss)
        variance = (events + non_events) * np.exp(-event_loss - non_event_loss)

        def sum_by_term(amounts: np.ndarray, weight_fn: Callable) -> np.ndarray:
            return np.concatenate(
                [
                    np.bincount(f.codes, amounts * weight_fn(f.values), f.size)
                    for f in factors
                ]
            )

        information = np.diag(sum_by_term(variance, np.square))
        for (rows, a), (columns, b) in combinations(blocks, 2):
            cells = np.bincount(
                a.codes * b.size + b.codes,
                variance * (a.values * b.values),
                a.size * b.size,
            )
            information[rows, columns] = cells.reshape(a.size, b.size)
            information[columns, rows] = information[rows, columns].T
        return cls(
            float(np.sum(events * event_loss + non_events * non_event_loss)),
            sum_by_term(event_residuals - non_event_residuals, np.positive),
            sum_by_term(event_residuals + non_event_residuals, np.abs),
            sum_by_term(
                event_residuals + non_event_residuals, lambda values: values != 0
            ),
            information,
        )

    @classmethod
    def unpacked(cls, packed_stats: np.ndarray, n_terms: int) -> LikelihoodStats:
        by_term = packed_stats[1:].reshape(-1, n_terms)
        return cls(packed_stats[0], *by_term[:3], by_term[3:])

    @staticmethod
    def packed_size(n_terms: int) -> int:
        return 1 + (3 + n_terms) * n_terms

    def packed(self) -> np.ndarray:
        return np.concatenate([np.ravel(field) for field in self])

    def only(self, terms: np.ndarray) -> LikelihoodStats:
        return LikelihoodStats(
            self.loss,
            *(field[terms] for field in self[1:4]),
            self.information[np.ix_(terms, terms)],
        )


class Optimum(NamedTuple):
    """Coefficients that solve the likelihood equations, and their ``covariance``.

    The coefficients are not identifiable along the columns of ``open_directions``, due to either collinearity
    or perfect separation, where coefficients diverge even though the probabilities have converged.
    """

    coefficients: np.ndarray
    covariance: np.ndarray
    open_directions: np.ndarray
    steps: int


def maximise(
    compute_stats: Callable[[np.ndarray], LikelihoodStats],
    start: np.ndarray,
    stats: LikelihoodStats | None = None,
) -> Optimum:
    """Iterate until every term's likelihood equation holds. Pass ``stats`` if already computed at ``start``.

    Each equation's tolerance is relative to its own residuals, and each term is scaled by its own information.
    This prevents false convergence caused by the data size or by a covariate's units or outliers.
    """
    coefficients = start
    stats = stats or compute_stats(start)
    is_indicator = (stats.support > 0) & np.isclose(
        stats.mass, stats.support, rtol=_SOLVED, atol=0
    )
    # If an indicator's cases all share a label, its coefficient grows by only one unit per step, so jump ahead.
    if (
        is_separating := is_indicator
        & (np.abs(stats.gradient) >= stats.mass * (1 - _ROUNDING))
    ).any():
        coefficients = coefficients + is_separating * np.sign(stats.gradient) * (
            np.log1p(stats.mass / _NO_CASES) + _LONGEST_STEP
        )
        stats = compute_stats(coefficients)

    for iteration in range(MAX_STEPS):
        if not np.isfinite(stats.information).all():
            raise NotConverged("a covariate is NaN, infinite or too large to square")
        covariance, flat_directions = _pseudo_inverse(stats.information)
        step = covariance @ stats.gradient
        is_stalled = step @ stats.gradient <= _SOLVED**2 * stats.support.max()
        within_tolerance = (
            np.abs(stats.gradient)
            <= (_NEARLY_SOLVED if is_stalled else _SOLVED) * stats.mass
        )
        if (within_tolerance | (stats.support < _NO_CASES)).all():
            divergent_direction = step * (
                np.abs(step) * stats.mass > 1e-3 * stats.support
            )
            unsupported_directions = np.eye(len(coefficients), dtype=bool)[
                :, stats.support < _NO_CASES
            ]
            return Optimum(
                coefficients,
                covariance,
                np.column_stack(
                    [flat_directions, divergent_direction, unsupported_directions]
                ),
                iteration,
            )

        step /= max(1.0, np.abs(step[is_indicator]).max(initial=0) / _LONGEST_STEP)
        while not (
            trial_stats := compute_stats(coefficients + step)
        ).loss <= stats.loss * (1 + _ROUNDING):
            step /= 2
        coefficients = coefficients + step
        stats = trial_stats
    raise NotConverged(f"the likelihood equations do not hold after {MAX_STEPS} steps")


def _pseudo_inverse(information: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pseudo-inverse of the information matrix and its null space, where the likelihood is flat."""
    scale = np.sqrt(
        np.where(information.diagonal() > 1e-300, information.diagonal(), 1)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(information / np.outer(scale, scale))
    is_flat = eigenvalues <= _SINGULAR * eigenvalues.max()
    range_basis = eigenvectors[:, ~is_flat] / scale[:, None]
    null_basis = eigenvectors[:, is_flat]
    return (
        range_basis / eigenvalues[~is_flat] @ range_basis.T,
        null_basis * (np.abs(null_basis) > _NEARLY_SOLVED) / scale[:, None],
    )
