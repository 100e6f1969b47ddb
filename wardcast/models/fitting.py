"""Unpenalised logistic regression on covariate patterns, with optional class weights.

Each Newton step is one distributed pass that aggregates the likelihood's gradient and Fisher information.
Spark ML's solvers are unsuitable: they stop on small coefficient updates, so one extreme covariate value can
cause false convergence, and they report no standard errors with many features or when any term is separated.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx

from wardcast.functions import sql
from wardcast.models.encoding import Encoding, code_sql
from wardcast.models.newton import Factor, LikelihoodStats, maximise
from wardcast.models.risk import RiskModel
from wardcast.runtime import distribute_library

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitResult:
    """A maximum-likelihood model with its training counts and fit diagnostics.

    ``std_errors`` follows the order of the model's terms. An entry is None if the term has no unique finite
    estimate because of collinearity or separation; other terms are unaffected.
    """

    model: RiskModel
    n: int
    events: int
    weighted: bool
    iterations: int
    std_errors: tuple[float | None, ...]

    @property
    def open_terms(self) -> list[str]:
        return [
            term
            for (term, _), std_error in zip(
                self.model.terms, self.std_errors, strict=True
            )
            if std_error is None
        ]

    @property
    def converged(self) -> bool:
        """Whether the coefficients have converged, not just the predicted probabilities."""
        return not self.open_terms

    @property
    def balancing_ratio(self) -> float | None:
        """The fraction of training cases with label 0, which is the class weight for label 1."""
        return (self.n - self.events) / self.n if self.n else None

    @property
    def calibrated_model(self) -> RiskModel:
        """The model calibrated so that its probabilities can be read as risks. Ranking is unchanged.

        Class weights make both labels appear equally frequent. Adding the true log-odds of the labels to
        the intercept corrects for this (King and Zeng, "Logistic regression in rare events data", 2001).
        """
        if not self.weighted or self.events in (0, self.n):
            return self.model
        return replace(
            self.model,
            intercept=self.model.intercept
            + math.log(self.events / (self.n - self.events)),
        )


def fit_logistic(
    patterns: DataFrame, encoding: Encoding, weighted: bool = True
) -> FitResult:
    """Fit a logistic regression to pattern counts. If ``weighted``, weight each class by the other's frequency.

    Raises ``NotConverged`` if the maximum likelihood is not reached. Memory is quadratic in the number of
    terms: about 40 MB per matrix for 2,200 terms.
    """
    design = _DesignMatrix(patterns, encoding)
    try:
        n = design.n
        events = design.events
        n_features = len(encoding.features)
        if events in (0, n):
            log.warning(
                "the training rows lack a label, so the model gives everyone the same risk"
            )
            model = RiskModel(
                encoding,
                math.log((events + 0.5) / (n - events + 0.5)),
                (0.0,) * n_features,
            )
            return FitResult(model, n, events, weighted, 0, (None,) * (1 + n_features))
        fit = _solve(design, weighted)
    finally:
        design.rows.unpersist()
    if not fit.converged:
        log.warning(
            "these terms are collinear or separate the labels: %s",
            ", ".join(fit.open_terms),
        )
    return fit


class _DesignMatrix:
    """Covariate patterns reparameterised to keep the solver well conditioned for any encoding.

    The intercept comes first. Each categorical column then has one term per indicator and one for all
    remaining values. Numeric columns come last, centred on their median.
    """

    def __init__(self, patterns: DataFrame, encoding: Encoding) -> None:
        self.encoding = encoding
        self.numeric = [
            feature.column for feature in encoding.features if feature.is_numeric
        ]
        self.encoded: dict[str, list[str]] = {}
        for column, value in encoding.indicators:
            self.encoded.setdefault(column, []).append(value)
        self.sizes = [1 + len(values) for values in self.encoded.values()]
        self.starts = dict(zip(self.encoded, np.cumsum([1, *self.sizes]).tolist()))
        self.width = 1 + sum(self.sizes) + len(self.numeric)

        code_exprs = (
            f"coalesce({code_sql(column, values, first=1)}, 0)"
            for column, values in self.encoded.items()
        )
        feature_exprs = [
            *code_exprs,
            *(f"double({sql.name(column)})" for column in self.numeric),
        ]
        feature_cols = [f"x{idx}" for idx in range(len(feature_exprs))]
        self.rows = (
            patterns.selectExpr("n", "events", *feature_exprs)
            .toDF("n", "events", *feature_cols)
            .persist()
        )
        medians = (
            percentile_approx(name, 0.5, 100)
            for name in feature_cols[len(self.sizes) :]
        )
        stats = self.rows.agg(F.sum("n"), F.sum("events"), *medians).first()
        self.n, self.events, *self.centres = (stat or 0 for stat in stats)
        distribute_library(patterns.sparkSession)

    def sums(
        self, coefficients: np.ndarray, event_weight: float, non_event_weight: float
    ) -> LikelihoodStats:
        sizes, centres = self.sizes, self.centres

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums = np.zeros(LikelihoodStats.packed_size(len(coefficients)))
            for batch in batches:
                n, events, *columns = (
                    column.to_numpy(zero_copy_only=False) for column in batch.columns
                )
                factors = [
                    Factor(1, np.zeros(len(n), np.intp)),
                    *(
                        Factor(size, codes.astype(np.intp))
                        for size, codes in zip(sizes, columns)
                    ),
                    *(
                        Factor.numeric(values - centre)
                        for centre, values in zip(centres, columns[len(sizes) :])
                    ),
                ]
                partial_sums += LikelihoodStats.of(
                    factors,
                    events * event_weight,
                    (n - events) * non_event_weight,
                    coefficients,
                ).packed()
            nonzero_idx = np.flatnonzero(partial_sums)
            yield pa.record_batch(
                {"cell": nonzero_idx, "amount": partial_sums[nonzero_idx]}
            )

        totals = (
            self.rows.mapInArrow(aggregate_partition, "cell long, amount double")
            .groupBy("cell")
            .sum("amount")
            .toArrow()
        )
        packed_stats = np.zeros(LikelihoodStats.packed_size(self.width))
        packed_stats[totals[0].to_numpy()] = totals[1].to_numpy()
        return LikelihoodStats.unpacked(packed_stats, self.width)

    def free_terms(self, stats: LikelihoodStats) -> np.ndarray:
        """Return term indices, excluding each column's most frequent level. A rare baseline causes near-collinearity."""
        spans = zip(self.starts.values(), self.sizes)
        return np.delete(
            np.arange(self.width),
            [start + stats.mass[start:][:size].argmax() for start, size in spans],
        )

    def contrasts(self) -> np.ndarray:
        """Return the matrix that maps solver coefficients to the intercept and the encoding's coefficients."""
        matrix = np.zeros((1 + len(self.encoding.features), self.width))
        matrix[0, [0, *self.starts.values()]] = 1
        for row, (column, value) in enumerate(self.encoding.features, start=1):
            if value is not None:
                baseline = self.starts[column]
                matrix[
                    row, [baseline, baseline + 1 + self.encoded[column].index(value)]
                ] = (-1, 1)
                continue
            idx = self.numeric.index(column)
            low, high = (
                self.encoding.ranges[column] if self.encoding.scaled else (0.0, 1.0)
            )
            matrix[[0, row], idx - len(self.numeric)] = (
                low - self.centres[idx],
                high - low or 1.0,
            )
        return matrix


def _solve(design: _DesignMatrix, weighted: bool) -> FitResult:
    n = design.n
    events = design.events
    non_events = design.n - design.events
    # Solver tolerances are measured in cases, so normalise the smaller class weight to 1.
    min_weight = min(events, non_events) / n if weighted else 1.0
    class_weights = (
        (non_events / n / min_weight, events / n / min_weight)
        if weighted
        else (1.0, 1.0)
    )
    initial_coefficients = np.zeros(design.width)
    initial_coefficients[0] = 0.0 if weighted else math.log(events / non_events)
    initial_stats = design.sums(initial_coefficients, *class_weights)
    free_idx = design.free_terms(initial_stats)

    def compute_stats(free_coefficients: np.ndarray) -> LikelihoodStats:
        coefficients = np.zeros(design.width)
        coefficients[free_idx] = free_coefficients
        return design.sums(coefficients, *class_weights).only(free_idx)

    optimum = maximise(
        compute_stats, initial_coefficients[free_idx], initial_stats.only(free_idx)
    )
    contrasts = design.contrasts()[:, free_idx]
    intercept, *slopes = (contrasts @ optimum.coefficients).tolist()
    variances = np.sum(contrasts @ optimum.covariance * contrasts, axis=1) / min_weight
    unidentified = np.abs(contrasts @ optimum.open_directions) > 1e-3 * (
        np.abs(contrasts) @ np.abs(optimum.open_directions)
    )
    std_errors = tuple(
        None if is_unidentified else math.sqrt(variance)
        for is_unidentified, variance in zip(unidentified.any(axis=1), variances)
    )
    return FitResult(
        RiskModel(design.encoding, intercept, tuple(slopes)),
        n,
        events,
        weighted,
        optimum.steps,
        std_errors,
    )
